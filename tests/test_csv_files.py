"""Tests that CSV parsing, column naming, type inference and file listing are independent of file size.

All test data is synthetic, and some of it is deliberately malformed.
"""

import csv
import io
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast import cli
from panelcast.functions.csv_text import make_unique_column_names
from panelcast.operators.headed_lines import RejectedFilesError, report_path_for
from panelcast.prices import jobs
from panelcast.prices.wide import read_wide
from panelcast.sources import files
from panelcast.sources.outputs import read_parquet
from panelcast.sources.typed_import import get_imported_path
from tests.builders import make_df
from tests.comparison import collect_sorted

FILLER_ROWS = "".join(f"{i},x\n" for i in range(40))


@pytest.fixture(params=["whole", "split"])
def any_size(request, configure):
    """Run each test once with files below the input split size and once with files above it."""
    configure(
        "spark.sql.files.maxPartitionBytes", "64" if request.param == "split" else "1m"
    )


def write(folder, **texts):
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def reference_csv_rows(*texts):
    """Parse two-column CSV texts with Python's `csv` module and return numbered data rows."""
    rows = []
    for text in texts:
        records = csv.reader(io.StringIO(text, newline=""))
        rows += [row for row in records if len(row) > 1 or "".join(row).strip(" ")][1:]
    return [
        (i, *(cell or None for cell in [*row, ""][:2])) for i, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("one_line_records", [False, True])
def test_unclosed_quote_raises_error(spark, tmp_path, any_size, one_line_records):
    path = write(
        tmp_path, prices=f'RegionName,2000-01\n{FILLER_ROWS}"Elm,1\n{FILLER_ROWS}'
    )
    with pytest.raises(ValueError, match="prices.csv: unclosed_quote"):
        read_wide(spark, path, one_line_records=one_line_records)


def test_unique_column_names_match_pandas(spark):
    rng = random.Random(2)
    headers = [["id", *rng.choices(["", "a", "A", "b.1", "c"], k=6)] for _ in range(60)]
    headers.append(["a", "a", "a.1", "a"])
    df = make_df(spark, "no int, names array<string>", enumerate(headers))
    expected = [
        list(pd.read_csv(io.StringIO(",".join(names))).columns) for names in headers
    ]
    assert collect_sorted(df, "no", make_unique_column_names(F.col("names"))) == list(
        enumerate(expected)
    )


def test_infers_types_from_all_values_across_files(spark, tmp_path, any_size):
    header = (
        "RegionName,SizeRank,gap,late_point,late_text,huge,nothing,2000-01,2000-02\n"
    )
    body = "".join(f"NA,{i}, {i},{i},00{i},{i},,{i},{i}\n" for i in range(30))
    edge_case_row = f"Elm,+7,NaN,1e2,12f,{2**63},NA,5,*"
    path = write(tmp_path, a=header + body, b=header + edge_case_row)
    wide_df = read_wide(spark, path, verbatim=True, infer_types=True)
    expected_types = (
        "string bigint double double string double double double double bigint"
    )
    assert [dtype for _, dtype in wide_df.dtypes] == expected_types.split()
    assert collect_sorted(wide_df.where("row_no >= 30")) == [
        ("Elm", 7, None, 100, "12f", 2.0**63, None, 5, None, 31),
        ("NA", 29, 29, 29, "0029", 29, None, 29, 29, 30),
    ]


def test_imported_tables_match_pandas_read_csv(spark, tmp_path, any_size):
    texts = {
        "indexed": ',a,a,"v1.`x`"\r\n'
        + "".join(f'{n},{n / 2},NA,"é\r\n{n}"\n' for n in range(30)),
        "_same layout": ',a,a,"v1.`x`"\n  \n0,1e3,,x',
        "cases": "State,state\n1,TX\n2\n",
    }
    invalid_texts = {"open": f'a,b\n{FILLER_ROWS}"', "empty": "", "blank": " \n"}
    folder = write(tmp_path / "in", **texts, **invalid_texts, bare="a,b")
    output = str(tmp_path / "out")
    with pytest.raises(RejectedFilesError):
        jobs.import_price_files(spark, folder, output, strict=True)
    assert not (tmp_path / "out").exists()

    column_report = jobs.import_price_files(spark, folder, output)
    assert collect_sorted(column_report.where("file_path < 'd' OR status <> 'ok'"))[
        4:
    ] == [
        ("bare.csv", 1, "ok", "a", "string", 0, None),
        ("bare.csv", 2, "ok", "b", "string", 0, None),
        ("blank.csv", 0, "empty", None, None, None, None),
        ("cases.csv", 1, "ok", "State", "bigint", 2, 3),
        ("cases.csv", 2, "ok", "state", "string", 1, None),
        ("empty.csv", 0, "empty", None, None, None, None),
        ("open.csv", 0, "unclosed_quote", None, None, None, None),
    ]
    for name, text in texts.items():
        table = pq.read_table(
            get_imported_path(spark, output, f"{name}.csv"), partitioning=None
        )
        expected = pd.read_csv(io.BytesIO(text.encode()))
        pd.testing.assert_frame_equal(table.to_pandas().fillna(-1), expected.fillna(-1))
    assert read_parquet(
        spark, get_imported_path(spark, output, "bare.csv")
    ).columns == ["a", "b"]
    assert read_parquet(spark, report_path_for(output)).count() == 3
    with pytest.raises(FileNotFoundError, match="no table for open.csv"):
        get_imported_path(spark, output, "open.csv")


def test_cli_imports_single_file(spark, tmp_path, capsys):
    path = write(tmp_path / "in", one="a\n1", other="b\n2") + "/one.csv"
    output = tmp_path / "out"
    assert cli.main(["import-price-files", path, str(output)]) == 0
    stdout = capsys.readouterr().out
    assert "bigint" in stdout and "other" not in stdout
    assert cli.main(["import-price-files", str(tmp_path / "absent"), str(output)]) == 1
