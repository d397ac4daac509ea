"""CSV extracts that state neither how they write dates nor whether they are compressed."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from ledgerline.plans.ingest import load_csv_extracts
from ledgerline.sources import csv
from ledgerline.sources.tables import read_table

HEADER = ("branch_id,branch_code,branch_name,region_name,address_line_1,city,state_code,"
          "postal_code,open_date,close_date,branch_status,created_ts,updated_ts\r\n")


def _branch(number: int, opened: str, name: str = "Main", created: str = "") -> str:
    return f'{number},B{number},{name},,"",,,01234,{opened},,ACTIVE,{created},\r\n'


def _land(folder, name: str, *lines: str) -> None:
    folder.mkdir(exist_ok=True)
    opened = gzip.open if name.endswith(".gz") else open
    with opened(folder / name, "wt", encoding="utf-8", newline="") as extract:
        extract.write(HEADER + "".join(lines))


def _load(spark, tmp_path):
    raw = str(tmp_path / "raw")
    profile = load_csv_extracts(spark, str(tmp_path / "landing"), raw, str(tmp_path / "record"),
                                ("branch",))
    return raw, {r.column_name: r for r in profile.collect()}


def test_each_extract_is_read_by_its_own_format(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(landing, "branch.csv", _branch(1, "2026-07-08", created="2026-07-08 10:20:30.5"))
    _land(landing, "branch.csv.gz", _branch(2, "08-JUL-2026", created="08-JUL-2026 10:20:30"))
    # The first dates fit both orders of day and month; only the last one tells.
    _land(landing, "branch.csv.us", _branch(3, "07/08/2026"), _branch(4, "07/18/2026"))
    _land(landing, "branch.csv.eu", _branch(5, "08/07/2026"), _branch(6, "18/07/2026"))
    raw, profile = _load(spark, tmp_path)
    days = {r.branch_id: r.open_date for r in read_table(spark, raw, "branch").collect()}
    assert days == {i: dt.date(2026, 7, 18 if i in (4, 6) else 8) for i in range(1, 7)}
    assert tuple(profile["open_date"])[2:] == (
        6, 6, 2, dt.datetime(2026, 7, 8), dt.datetime(2026, 7, 18))
    assert profile["created_ts"].latest == dt.datetime(2026, 7, 8, 10, 20, 30, 500000)
    assert profile["address_line_1"].filled_count == profile["city"].distinct_count == 0


def test_text_returns_unchanged(spark, tmp_path):
    name = ' a,"b"\r\nc\t '
    _land(tmp_path / "landing", "branch.csv", _branch(1, "2026-07-18", '" a,""b""\r\nc\t "'),
          _branch(2, "2026-07-18", "  x "))
    raw, _ = _load(spark, tmp_path)
    names = {r.branch_id: r.branch_name for r in read_table(spark, raw, "branch").collect()}
    assert names == {1: name, 2: "  x "}


@pytest.mark.parametrize("line", [
    "7,B7,Main\r\n",  # too few fields
    _branch(7, "2026-07-18").replace("ACTIVE", "ACTIVE,more"),
    _branch(7, "2026-02-30"), _branch(7, "18-JUL-2026"),
    _branch(7, "2026-07-18").replace("7,B7", "seven,B7"),
    _branch(7, "2026-07-18").replace("7,B7", "7.5,B7"),
])
def test_malformed_lines_fail_and_nothing_is_loaded(spark, tmp_path, line):
    _land(tmp_path / "landing", "branch.csv", _branch(1, "2026-07-18"), _branch(2, "2026-07-18"),
          line)
    with pytest.raises(ValueError, match="branch"):
        _load(spark, tmp_path)
    assert not (tmp_path / "raw").exists()


def test_a_date_is_parsed_once_however_many_rows_have_it(spark, tmp_path, monkeypatch):
    _land(tmp_path / "landing", "branch.csv", *[_branch(i, "07/18/2026") for i in range(500)])
    parsed, by_file = [], csv._by_file

    def counted(rows, **measures):
        parsed.append(rows.count())
        return by_file(rows, **measures)

    monkeypatch.setattr(csv, "_by_file", counted)
    _, profile = _load(spark, tmp_path)
    assert parsed[-1] == 2  # the date, and the empty fields
    assert profile["open_date"].latest == dt.datetime(2026, 7, 18)
