"""Parse raw price exports from line tables, where each file has its own schema and column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.csv_text import (
    get_field,
    is_present,
    null_if_missing,
    find_column_index,
)
from panelcast.functions.dates import label_year
from panelcast.functions.names import has_text
from panelcast.functions.numbers import to_number, has_multiple_values
from panelcast.operators.columns import compute_once
from panelcast.operators.headed_lines import file_headers, file_records
from panelcast.operators.skew import salted_join, with_group_stats
from panelcast.prices.eligibility import DEFAULT_RULES, EligibilityRules
from panelcast.sources.scratch import materialize

_MONTH_PREFIX = r"\A[0-9]{4}-[0-9]{2}"


def export_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's state, metro, region and month column indexes, and its `status`."""
    column_names = F.col("names")
    state_column = F.when(F.array_contains(column_names, "State"), "State").when(
        F.array_contains(column_names, "StateName"), "StateName"
    )
    layouts = compute_once(
        file_headers(lines),
        state_column=state_column,
        state_at=find_column_index(column_names, state_column),
        metro_at=find_column_index(column_names, "Metro"),
        region_id_at=find_column_index(column_names, "RegionID"),
        region_name_at=find_column_index(column_names, "RegionName"),
        months=_month_columns(column_names),
    )
    status = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("state_at").isNull(), "no_state")
        .when(F.size("months") == 0, "no_months")
        .when(F.col("region_name_at").isNull(), "no_name")
    )
    return layouts.withColumn("status", status.otherwise("ok"))


def layout_report(layouts: DataFrame) -> DataFrame:
    """Summarize `export_layouts` as a readable report of each file's columns and month range."""
    return layouts.select(
        "file_path",
        "state_column",
        F.col("metro_at").isNotNull().alias("has_metro"),
        F.size("months").alias("month_count"),
        F.array_min("months.month_label").alias("first_month"),
        F.array_max("months.month_label").alias("last_month"),
        "data_lines",
        "status",
    )


def export_observations(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Unpivot valid files to one row per record and month, flagging missing and invalid values."""
    cell_kind = F.when(F.col("zhvi").isNotNull(), "number").when(
        is_present(F.col("cell")), "junk"
    )
    return (
        _month_cells(_with_fields(file_records(lines, layouts), "region_name"))
        .withColumn("cell_kind", cell_kind.otherwise("missing"))
        .select(
            "file_path",
            "line_no",
            "month_label",
            "year",
            "region_name",
            "zhvi",
            "cell_kind",
        )
    )


def consolidate_prices(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Deduplicate overlapping exports to one price per `region` and month, with the min and max.

    The export with the latest month is treated as the newest and takes precedence, as does the
    last line within a file. The region key is RegionID. A missing ID is filled from records with
    the same name and state if they agree on one; otherwise the key falls back to 'Name, STATE'.
    """
    enriched = layouts.withColumns(
        {
            "last_month": F.array_max("months.month_label"),
            "state_name_at": find_column_index(F.col("names"), "StateName"),
        }
    )
    fields = "region_id", "region_name", "state", "state_name"
    keyed = _with_region_keys(
        _with_fields(file_records(lines, materialize(enriched)), *fields)
    )
    latest_record = F.max(
        F.struct("last_month", "file_path", "line_no", "month_at", "zhvi")
    )
    return (
        _month_cells(keyed.where("region IS NOT NULL"))
        .where("zhvi IS NOT NULL")
        .groupBy("region", F.substring("month_label", 1, 7).alias("month_label"))
        .agg(
            latest_record["zhvi"].alias("zhvi"),
            latest_record["file_path"].alias("file_path"),
            F.count("*").alias("times_listed"),
            F.min("zhvi").alias("lowest"),
            F.max("zhvi").alias("highest"),
        )
    )


def eligible_records(
    lines: DataFrame, layouts: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the eligibility rules per file and return the passing records with their `line_text`.

    Months are counted before numeric parsing, so unparseable values count as present. Both metro
    rules are skipped for files without a Metro column.
    """
    records = _with_fields(
        file_records(lines, layouts), "state", "metro", "region_name"
    )
    matches_code = F.col("state") == rules.state_code
    matches_name = F.upper("state") == rules.state_name.upper()
    in_state = F.when(F.col("state_column") == "State", matches_code).otherwise(
        matches_name
    )
    in_metro = F.col("metro_at").isNull() | has_text(F.col("metro"))
    present = F.filter(
        "months.month_at", lambda idx: is_present(get_field(F.col("fields"), idx))
    )
    candidates = (
        compute_once(records.where(in_state & in_metro), months_present=F.size(present))
        .where(F.col("months_present") >= rules.min_months)
        .select(
            "file_path",
            "line_no",
            "region_name",
            "metro",
            "months_present",
            "line_text",
        )
    )
    n_cities = F.count_distinct("region_name").alias("metro_cities")
    stats = with_group_stats(
        materialize(candidates), ["file_path", "metro"], ["line_no"], n_cities
    )
    meets_min_cities = F.col("metro").isNull() | (
        F.col("metro_cities") >= rules.min_cities
    )
    return stats.where(meets_min_cities).drop("metro_cities")


def _with_region_keys(records: DataFrame) -> DataFrame:
    def build_join_key(state_col: str) -> Column:
        return F.when(
            F.col("region_name").isNotNull(),
            F.concat_ws(", ", "region_name", F.upper(state_col)),
        )

    with_id = records.where("region_id IS NOT NULL")
    # Files without state codes use the full state name, so key the ID lookup on both forms.
    full_name_key = F.when(
        F.col("state_name").isNotNull(), build_join_key("state_name")
    )
    join_keys = F.explode(F.array(build_join_key("state"), full_name_key))
    id_lookup = (
        with_id.select("region_id", join_keys.alias("place"))
        .groupBy("place")
        .agg(
            F.when(~has_multiple_values(F.col("region_id")), F.min("region_id")).alias(
                "known_id"
            )
        )
    )
    without_id = records.where("region_id IS NULL").withColumn(
        "place", build_join_key("state")
    )
    joined = salted_join(without_id, id_lookup, ["place"], ["file_path", "line_no"])
    return with_id.withColumn("region", F.col("region_id")).union(
        joined.select(*records.columns, F.coalesce("known_id", "place"))
    )


def _month_columns(column_names: Column) -> Column:
    """Find columns named YYYY-MM, falling back to a prefix match only if there are none."""
    distinct_names = F.array_distinct(column_names)
    exact_matches = F.filter(
        distinct_names, lambda name: name.rlike(_MONTH_PREFIX + r"\z")
    )
    prefix_matches = F.filter(distinct_names, lambda name: name.rlike(_MONTH_PREFIX))
    return F.transform(
        F.when(F.size(exact_matches) > 0, exact_matches).otherwise(prefix_matches),
        lambda name: F.struct(
            name.alias("month_label"),
            label_year(name).alias("year"),
            find_column_index(column_names, name).alias("month_at"),
        ),
    )


def _month_cells(records: DataFrame) -> DataFrame:
    cells = records.select("*", F.inline("months"))
    cells = cells.withColumn("cell", get_field(F.col("fields"), F.col("month_at")))
    return compute_once(cells, zhvi=to_number(F.col("cell")))


def _with_fields(records: DataFrame, *field_names: str) -> DataFrame:
    raw_fields = {
        name: get_field(F.col("fields"), F.col(f"{name}_at")) for name in field_names
    }
    cleaned_fields = {name: null_if_missing(F.col(name)) for name in field_names}
    return compute_once(records.withColumns(raw_fields), **cleaned_fields)
