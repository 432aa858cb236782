"""Landing files: routing, CSV splitting against a plain Python parser, typing,
quarantine and the full load.  All file contents are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from cashcast.plans import ingest
from cashcast.sources import landing, sinks
from helpers import LINES_SCHEMA, write_tables


def python_fields(line):
    """Plain splitter: commas outside double quotes split, values are trimmed,
    enclosing quotes go, "" is a quote inside them, and tokens become None."""
    fields, quoted = [""], False
    for ch in line:
        quoted ^= ch == '"'
        if ch == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += ch
    vals = []
    for f in map(str.strip, fields):
        if f.startswith('"'):
            f = f[1:].removesuffix('"').replace('""', '"').strip()
        vals.append(None if f in landing.MISSING_TOKENS else f)
    return vals


TRICKY = [
    "a,b,c",
    ",a",
    "a,",
    "",
    '"x,y",z',
    '"a""b",c',
    '"unclosed, runs to end',
    'n, "  spaced , quoted " ,NA',
    '1,"cinema, ""urgent""",3',
    '"",N/A,<NA>,#N/A,nan,NULL,None',
    "   ,  ,  ",
    '"abc"',
    '7, "Mall, north",5',
    'Hall "A, B",2',
    '1,"' + "long, " * 40_000 + '",3',
]


@pytest.mark.parametrize("line", TRICKY)
def test_split_fields_matches_python(spark, line):
    df = spark.createDataFrame([(line,)], "text string")
    got = df.select(landing.split_fields(F.col("text"))).first()[0]
    assert got == python_fields(line)


def test_counts_of_any_length(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("0" * 30 + "12",), ("9" * 19,), ("1.5",)], "v string")
    got = [r[0] for r in df.select(landing._typed(F.col("v"), "count")).collect()]
    assert got == [2**63 - 1, 12, None, None]


@pytest.mark.parametrize(
    "name, table",
    [
        ("Cash_MANAGEMENT.csv", "atm_master"),
        ("risk_management.csv", "atm_master"),
        ("transaction_risk_flags.csv", "atm_transactions"),
        ("Assessment_Q4.CSV", "corporate_risk"),
        ("notes.txt", None),
        ("ATM_Master_p000.csv", "atm_master"),
        ("daily_trans_p000_00.csv", "atm_transactions"),
    ],
)
def test_routing(spark, name, table):
    df = spark.createDataFrame([(name,)], "file_name string")
    assert df.select(landing.route_target("file_name")).first()[0] == table


def _landing_rows():
    bom = "\ufeff"
    return [
        ("b_trans.csv", 1, bom + "Date,ATM_ID,Amount,Number_of_Trxs\r"),
        ("b_trans.csv", 2, "2024-01-01, 7 ,100.5,3\r"),
        ("b_trans.csv", 3, '2024-01-02,ATM_000008,"1,200",x'),
        ("b_trans.csv", 4, "   "),
        ("b_trans.csv", 5, "2023-02-30,7,5,1"),
        ("b_trans.csv", 6, "13/06/2024,7,5,1"),
        ("b_trans.csv", 7, "2024-01-03,7"),
        ("b_trans.csv", 8, "NA,7,5,1"),
        ("a_trans.csv", 1, "ATM_ID,Number_of_Trxs,Amount,Date,Terminal_Note"),
        ("a_trans.csv", 2, '9,4,-50,2024-02-01,"note, with comma"'),
        ("master.csv", 1, "Date,ATM_ID,Location_Type,Cash_Demand_Next_Day,Region_Code"),
        ("master.csv", 2, "2022-01-01,ATM_000007,  Mall ,1000,R1"),
        ("risk_assess.csv", 1, "Date,Debt_Equity_Ratio,Financial_Risk_Label,GDP_Growth_Rate,Inflation_Rate"),
        ("risk_assess.csv", 2, "2024-03-01,1.5, High,0.041,3.4%"),
        ("notes.txt", 1, "free text"),
        ("notes.txt", 2, "2024-01-01,1,2,3"),
    ]


def test_routes_and_data_rows(spark):
    lines = spark.createDataFrame(_landing_rows(), LINES_SCHEMA)
    r = {x.file_name: x for x in landing.route_files(lines).collect()}
    assert r["b_trans.csv"].data_rows == 6
    assert (r["b_trans.csv"].loaded, r["a_trans.csv"].loaded) == (True, False)
    assert r["notes.txt"].target_table is None and r["notes.txt"].loaded is None


def test_typed_rows_and_quarantine_partition_the_data_lines(spark):
    lines = spark.createDataFrame(_landing_rows(), LINES_SCHEMA)
    parsed = landing.parsed_lines(lines)
    tx = {(x.file_name, x.line_no): x for x in landing.typed_rows(parsed, "atm_transactions").collect()}
    assert tx[("b_trans.csv", 2)].atm_id == "7" and tx[("b_trans.csv", 2)].amount == 100.5
    assert tx[("b_trans.csv", 3)].amount is None and tx[("b_trans.csv", 3)].number_of_trxs is None
    assert tx[("a_trans.csv", 2)].amount == -50.0 and tx[("a_trans.csv", 2)].number_of_trxs == 4
    bad = {(x.file_name, x.line_no): x.reason for x in landing.quarantined_lines(parsed).collect()}
    assert bad == {
        ("b_trans.csv", 5): "bad_date",
        ("b_trans.csv", 6): "bad_date",
        ("b_trans.csv", 7): "field_count",
        ("b_trans.csv", 8): "bad_date",
    }
    risk = landing.typed_rows(parsed, "corporate_risk").first()
    assert (risk.financial_risk_label, risk.gdp_growth_rate, risk.inflation_rate) == ("High", 0.041, None)
    master = landing.typed_rows(parsed, "atm_master").first()
    assert (master.location_type, master.cash_demand_next_day) == ("Mall", 1000.0)


def test_full_load_replaces_tables_and_reruns_unchanged(spark, workdir):
    folder = write_tables(spark, workdir, {"landing_lines": spark.createDataFrame(_landing_rows(), LINES_SCHEMA)})
    first = sorted(map(tuple, ingest.load_landing_tables(spark, folder).collect()))
    assert first == [
        ("atm_master", "master.csv", 1, 0),
        ("atm_transactions", "b_trans.csv", 2, 4),
        ("corporate_risk", "risk_assess.csv", 1, 0),
    ]
    assert sorted(map(tuple, ingest.load_landing_tables(spark, folder).collect())) == first


def test_full_load_fails_without_routed_files(spark, workdir):
    rows = [("notes.txt", 1, "hello"), ("readme.md", 1, "x")]
    folder = write_tables(spark, workdir, {"landing_lines": spark.createDataFrame(rows, LINES_SCHEMA)})
    with pytest.raises(ValueError):
        ingest.load_landing_tables(spark, folder)
    assert not os.path.exists(os.path.join(folder, "loaded"))
    written = sinks.job_dir(spark, folder)
    assert not os.path.exists(written) or os.listdir(written) == []


def test_read_landing_folder(spark, workdir):
    # Made-up CSV drops for the test.
    folder = os.path.join(workdir, "drop")
    os.makedirs(folder)
    with open(os.path.join(folder, "Cash_MANAGEMENT.csv"), "w", newline="") as f:
        f.write("Date,ATM_ID,Location_Type,Cash_Demand_Next_Day\r\n2022-01-01,ATM_000007,Mall,5\r\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("first\n\nthird")
    rows = sorted(map(tuple, landing.read_landing_folder(spark, folder).collect()))
    assert rows == [
        ("Cash_MANAGEMENT.csv", 1, "Date,ATM_ID,Location_Type,Cash_Demand_Next_Day\r"),
        ("Cash_MANAGEMENT.csv", 2, "2022-01-01,ATM_000007,Mall,5\r"),
        ("notes.txt", 1, "first"),
        ("notes.txt", 2, ""),
        ("notes.txt", 3, "third"),
    ]
    routes = {r.file_name: r.target_table for r in landing.route_files(landing.read_landing_folder(spark, folder)).collect()}
    assert routes == {"Cash_MANAGEMENT.csv": "atm_master", "notes.txt": None}


def test_lines_of_split_files_keep_their_numbers(spark, workdir):
    # Made-up lines for the test.
    files = {f"trans_{k}.csv": [f"row {i}," + "é" * (i * 7 % 23) + "\r" * (i % 2) for i in range(40 * k)] for k in range(4)}
    for name, lines in files.items():
        with open(os.path.join(workdir, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n" * (len(lines) % 80 == 0 and len(lines) > 0))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        read = landing.read_landing_folder(spark, workdir)
        got = sorted(map(tuple, read.collect()))
        assert spark.read.text(workdir).rdd.getNumPartitions() > 10
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_load_landing_folder(spark, workdir):
    # Made-up CSV drops for the test.
    folder = os.path.join(workdir, "drop")
    os.makedirs(folder)
    with open(os.path.join(folder, "daily_trans_01.csv"), "w") as f:
        f.write("Date,ATM_ID,Amount,Number_of_Trxs\n2024-01-01,7,10,1\n2024-02-30,7,10,1\n")
    out = sorted(map(tuple, ingest.load_landing_folder(spark, folder).collect()))
    assert out == [("atm_transactions", "daily_trans_01.csv", 1, 1)]


def test_landing_files_feed_the_feature_matrix(spark, workdir):
    # Made-up CSV lines for the test.
    files = {
        "trans_1.csv": ["Date,ATM_ID,Amount,Number_of_Trxs", "2024-01-01,ATM_7,10,1", "2024-01-01,ATM_7,10,1", "bad,ATM_7,1,1"],
        "trans_2.csv": ["ATM_ID,Date,Amount,Number_of_Trxs", "ATM_7,2024-01-02,40,2"],
        "master.csv": ["Date,ATM_ID,Location_Type,Cash_Demand_Next_Day", "2024-01-01,7,Mall,5"],
        "risk.csv": ["Date,Debt_Equity_Ratio,Financial_Risk_Label,GDP_Growth_Rate,Inflation_Rate", "2024-01-02,1.5,Low,0.00005,0.03"],
    }
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    folder = write_tables(spark, workdir, {"landing_lines": spark.createDataFrame(rows, LINES_SCHEMA)})
    for _ in range(2):  # a rerun changes nothing
        got = ingest.features_from_landing_files(spark, folder).orderBy("transaction_date").collect()
        assert [(r.location_type, r.total_cash_out, r.total_transactions) for r in got] == [("Mall", 20.0, 2), ("Mall", 40.0, 2)]
        assert [(r.gdp_growth_rate, r.cash_out_lag_1) for r in got][1] == (0.00005, 20.0)
        assert got[0].gdp_growth_rate is None
