"""CSV sources and sinks: dialect, missing-value tokens, round trips and missing files."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from starloom.plans import catalog, customers


def _write(path, text: str) -> str:
    path.write_text(text, encoding="utf-8")
    return str(path)


# Made-up customer rows for the test, with quoted decimal commas and missing-value tokens.
CUSTOMER_CSV = (
    "customer_id,name,gender,signup_date,spend,city,category\n"
    '"1","  ana MARÍA ","m","2026-01-05","""373,33""","quetzaltenango","vip "\n'
    '"1","Ana María","M","05/01/2026","""373,33""","Quetzaltenango","Vip"\n'
    '"2","o\'neil","NA","31/02/2026",,"  mixco","N/A"\n'
    '"3","","f","","10","Mixco","frecuente"\n'
)


def test_read_customer_csv_keeps_text_and_nulls_tokens(spark, tmp_path):
    rows = customers.read_customer_csv(spark, _write(tmp_path / "c.csv", CUSTOMER_CSV)).collect()
    assert len(rows) == 4
    assert rows[0]["name"] == "  ana MARÍA " and rows[0]["spend"] == '"373,33"'
    assert rows[2]["gender"] is None and rows[2]["spend"] is None and rows[2]["category"] is None
    assert rows[3]["name"] is None and rows[3]["signup_date"] is None


def test_clean_customer_file_round_trip(spark, tmp_path):
    source = _write(tmp_path / "c.csv", CUSTOMER_CSV)
    out = customers.clean_customer_file(spark, source, str(tmp_path / "clean"))
    rows = sorted(tuple(r) for r in out.collect())
    mean = (373.33 + 10.0) / 2
    assert rows == [
        (1, "Ana María", "M", "2026-01-05", 373.33, "Quetzaltenango", "Vip"),
        (2, "O'Neil", "Nan", "Desconocido", mean, "Mixco", "Nan"),
        (3, "Nan", "F", "Desconocido", 10.0, "Mixco", "Frecuente"),
    ]
    again = customers.clean_customer_file(spark, source, str(tmp_path / "clean"))
    assert again.count() == 3


def test_missing_csv_stops_the_job(spark, tmp_path):
    with pytest.raises(AnalysisException):
        customers.read_customer_csv(spark, str(tmp_path / "absent.csv")).collect()
    with pytest.raises(AnalysisException):
        catalog.read_title_csv(spark, str(tmp_path / "absent.csv")).collect()


def test_read_title_csv_keeps_quoted_commas(spark, tmp_path):
    # Made-up catalogue rows for the test.
    text = (
        "title_id,title_type,name,director,cast_members,country,date_added,year,rating,duration\n"
        '"t1","Movie","  Río, tierra ","A B","X Y, Z W","Valdoria, Kelvaria","marzo 7, 2019","2019.0"," pg-13","1h 35m"\n'
        '"t2","TV Show","Mar",,,,"",tbd,"TV-MA","3 Seasons"\n'
    )
    rows = catalog.read_title_csv(spark, _write(tmp_path / "t.csv", text)).collect()
    assert rows[0]["cast_members"] == "X Y, Z W" and rows[0]["country"] == "Valdoria, Kelvaria"
    assert rows[0]["name"] == "  Río, tierra "
    assert rows[1]["director"] is None and rows[1]["date_added"] is None
    fact = catalog.clean_titles(catalog.read_title_csv(spark, str(tmp_path / "t.csv"))).collect()
    assert tuple(fact[0]) == ("t1", "Movie", "Río, Tierra", "Valdoria, Kelvaria", None, "PG-13", 95, None)
    assert tuple(fact[1]) == ("t2", "TV Show", "Mar", None, None, "TV-MA", None, 3)


def test_customer_csv_with_other_columns_fails(spark, tmp_path):
    # Made-up file for the test: the second column is misnamed.
    path = _write(tmp_path / "c.csv", "customer_id,nombre,gender,signup_date,spend,city,category\n1,a,m,,1,x,y\n")
    with pytest.raises(Exception):
        customers.read_customer_csv(spark, path).collect()
