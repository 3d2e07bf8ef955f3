from pyspark.sql import functions as F

from panelkit.sources.forecast import json_series
from panelkit.sources.html import html_table, parse_first_table
from panelkit.sources.landing import read_csv

# Made-up page for the test: a decoy table, nested tags, a th cell in the body,
# character references and a second matching table that must be ignored.
PAGE = """<html><body>
<table class="legend"><thead><tr><th>Band</th></tr></thead><tbody><tr><td>x</td></tr></tbody></table>
<table class="big wpr-table"><thead><tr><th>Rank</th><th> Country </th><th>Score</th></tr></thead>
<tbody>
<tr><th scope="row">1</th><td>
  <a href="/c"><span>R&#233;jurise</span></a>
</td><td> 52.86 </td><td>extra</td></tr>
<tr><th>2</th><td>Vietnam</td><td></td></tr>
</tbody></table>
<table class="wpr-table"><thead><tr><th>Other</th></tr></thead><tbody><tr><td>no</td></tr></tbody></table>
</body></html>"""


def test_first_matching_table_only():
    headers, rows = parse_first_table(PAGE, "wpr-table")
    assert headers == ["Rank", "Country", "Score"]
    assert rows == [["1", "Réjurise", "52.86", "extra"], ["2", "Vietnam", ""]]
    assert parse_first_table("<html><table class='legend'></table></html>", "wpr-table") == ([], [])


def test_html_cells_long_form(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no table</p>")], "page_id long, html string")
    got = sorted(tuple(r) for r in html_table(pages).collect())
    assert got == [(1, 1, "Country", "Réjurise"), (1, 1, "Rank", "1"), (1, 1, "Score", "52.86"),
                   (1, 2, "Country", "Vietnam"), (1, 2, "Rank", "2"), (1, 2, "Score", "")]


def test_json_series_pairs_to_shorter_array(spark):
    bodies = [
        (1, '{"hourly": {"time": ["t0", "t1"], "temperature_2m": [1.5]}}'),
        (2, '{"error": true}'),
        (3, '{"hourly": {"time": ["t0"], "temperature_2m": [null]}}'),
        (4, '{"hourly": {"time": ["t0", "t1"'),
        (1, '{"hourly": {"time": ["t0", "t1"], "temperature_2m": [1.5]}}'),
        (5, '{"hourly": {"time": ["t0"], "temperature_2m": [1.5]}} and more'),
        (6, '{"hourly": {"time": ["t0"], "temperature_2m": [1.5]}}, {"hourly": {"time": ["t0"], "temperature_2m": [1.5]}}'),
        (7, '{"hourly": {"time": ["t0"], "temperature_2m": [1.5]}}}'),
        (8, ' {"hourly": {"time": ["t8"], "temperature_2m": [2]}}\n'),
        (9, None),
        (10, ""),
    ]
    df = spark.createDataFrame([(p, 7, b) for p, b in bodies], "payload_id long, station_id long, body string")
    df = df.withColumn("fetched_at", F.current_timestamp())
    got = sorted((r["payload_id"], r["pos"], r["time"], r["temp"]) for r in json_series(df).collect())
    assert got == [(1, 0, "t0", 1.5), (3, 0, "t0", None), (8, 0, "t8", 2.0)]


def test_csv_is_read_in_pieces_where_lines_are_rows(spark, tmp_path):
    rows = [(i, f'"a, ""{i}"""' if i % 3 else "", i / 2) for i in range(2000)]
    text = "id,name,share\n" + "".join(f"{i},{name},{share}\n" for i, name, share in rows)
    (tmp_path / "lines.csv").write_text(text)
    (tmp_path / "breaks.csv").write_text(text + '2000,"two\n7,lines",1\n')
    want = [(i, f'a, "{i}"' if name else None, share) for i, name, share in rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        lines, breaks = (read_csv(spark, str(tmp_path / f"{name}.csv")) for name in ("lines", "breaks"))
        assert lines.rdd.getNumPartitions() > 2
        assert sorted(map(tuple, lines.collect())) == want
        assert sorted(map(tuple, breaks.collect())) == [*want, (2000, "two\n7,lines", 1.0)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
