"""Campaign CSV export parsing on hand-built lines, odd ones included."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from viewtally.sources import campaign_files as CF

# Made-up export files for the test: header variants, quoting, blanks and bad numbers.
LINES = [
    ("a.csv", 1, " Network_ID , CAMPAIGN_ID,campaign_name"),
    ("a.csv", 2, "1,10,Campaign 10"),
    ("a.csv", 3, '2, 020 ,"  Quoted, with comma  "'),
    ("a.csv", 4, '+3,30,"He said ""hi"""'),
    ("a.csv", 5, ""),
    ("a.csv", 6, "   "),
    ("a.csv", 7, "4,40"),
    ("a.csv", 8, "x21,50,Bad"),
    ("a.csv", 9, "5,21.0,Decimal"),
    ("a.csv", 10, "5,1e5,Exponent"),
    ("a.csv", 11, "5,,Empty id"),
    ("a.csv", 12, "5,2147483648,Too big"),
    ("a.csv", 13, "6,60,,extra,fields"),
    ("a.csv", 14, "-1,70,Negative network"),
    ("a.csv", 15, "7,0210014,Leading zero"),
    ("a.csv", 16, "8,10,Campaign 10 again"),
    ("b.csv", 1, "campaign_id,network_id"),
    ("b.csv", 2, "1,2"),
]


def classified(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    return CF.classify_records(lines)


def test_kept_records(spark):
    kept = {r["line_no"]: (r["campaign_id"], r["network_id"], r["campaign_name"])
            for r in CF.campaign_records(classified(spark)).collect()}
    assert kept == {
        2: (10, 1, "Campaign 10"),
        3: (20, 2, "Quoted, with comma"),
        4: (30, 3, 'He said "hi"'),
        13: (60, 6, ""),
        14: (70, -1, "Negative network"),
        15: (210014, 7, "Leading zero"),
        16: (10, 8, "Campaign 10 again"),
    }


def test_empty_first_fields_and_long_names(spark):
    """The first field may be empty, and a name may be of any length."""
    name = "x, " * 70_000 + "x"
    made_up = [(1, "campaign_name,campaign_id,network_id"), (2, ",10,3"), (3, f'"{name}",11,3'), (4, '"",12,3')]
    lines = spark.createDataFrame([("n.csv", *line) for line in made_up], "file_name string, line_no int, line string")
    kept = {r["campaign_id"]: r["campaign_name"] for r in CF.campaign_records(CF.classify_records(lines)).collect()}
    assert kept == {10: "", 11: name, 12: ""}
    made_up = [("i.csv", 1, "campaign_id,network_id,campaign_name"), ("i.csv", 2, ",3,No id")]
    rejects = CF.campaign_record_rejects(CF.classify_records(spark.createDataFrame(made_up, lines.schema))).collect()
    assert [r["reason"] for r in rejects] == ["bad_number"]


def test_rejects_with_reasons(spark):
    rejects = {(r["file_name"], r["line_no"]): r["reason"]
               for r in CF.campaign_record_rejects(classified(spark)).collect()}
    assert rejects == {
        ("a.csv", 7): "missing_column",
        ("a.csv", 8): "bad_number",
        ("a.csv", 9): "bad_number",
        ("a.csv", 10): "bad_number",
        ("a.csv", 11): "bad_number",
        ("a.csv", 12): "bad_number",
        ("b.csv", 2): "missing_column",
    }


def test_file_summary_adds_up(spark):
    summary = {r["file_name"]: r for r in CF.file_summary(classified(spark)).collect()}
    a = summary["a.csv"]
    assert (a["lines"], a["blank_lines"], a["kept"], a["missing_column"], a["bad_number"]) == (16, 2, 7, 1, 5)
    for r in summary.values():
        assert r["lines"] == 1 + r["blank_lines"] + r["kept"] + r["missing_column"] + r["bad_number"]


def test_duplicates_take_last_listing(spark):
    dups = CF.csv_duplicates(CF.campaign_records(classified(spark))).collect()
    assert len(dups) == 1
    d = dups[0]
    assert (d["campaign_id"], d["records"], list(d["network_ids"]), d["last_network_id"]) == (10, 2, [1, 8], 8)


def test_publish_keys_are_plain_decimal(spark):
    pub = CF.published_messages(CF.campaign_records(classified(spark)))
    keys = {r["line_no"]: r["msg_key"] for r in pub.collect()}
    assert keys[15] == "210014" and keys[14] == "70"
    assert pub.filter(F.col("pub_order") < 1).count() == 0


def test_files_are_read_with_line_numbers(spark, odd, tmp_path, caplog):
    """The table's lines written out as files give the same records, although a file is read in several blocks."""
    lines = CF.read_campaign_lines(spark, odd)
    for n, (name,) in enumerate(sorted(lines.select("file_name").distinct().collect())):
        text = [r["line"] for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        (tmp_path / f"{n:03}.csv").write_text("\n".join(text) + "\n", encoding="utf-8")
    (tmp_path / "none.csv").touch()
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, "300b")
    try:
        read = CF.read_campaign_files(spark, str(tmp_path))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "none.csv is empty" in caplog.text
    columns = ["line_no", "line", "outcome", "campaign_id", "network_id", "campaign_name"]
    found, expected = (sorted(map(str, CF.classify_records(x).select(*columns).collect())) for x in (read, lines))
    assert found == expected
    with pytest.raises(AnalysisException):
        CF.read_campaign_files(spark, str(tmp_path / "missing"))
