"""Text preprocessing for LLM training: filter, deduplicate, redact, tokenize, pack and shard.

All operators take a table with an integer `doc_id` and a string `text`, and share these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated. A task needs memory for a few megabytes of text or for its longest
  document, whichever is larger.
- Ids may be null or duplicated. Every row counts as a document, and null ids sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect an operator. When they are passed through, an output column
  overwrites any input column of the same name.
"""
