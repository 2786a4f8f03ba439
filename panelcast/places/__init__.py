"""Place name matching, entity resolution and geographic neighbours."""
