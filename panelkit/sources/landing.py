"""Landing, scanning and writing tables as files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelkit.operators.clean import clean_table, rename_columns, require_columns
from panelkit.session import run_path
from panelkit.sources.versions import make_current

QUOTING = {"escape": '"'}  # a quote inside a quoted value is doubled
WHOLE = r"^[+-]?(0|[1-9][0-9]{0,17})$"
NUMBER = r"^([+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)$"

CELL = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
WHOLE_LINE = rf"^{CELL}(?:,{CELL})*+\z"  # a row of well-formed cells that ends with its line


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write a Parquet table to the new folder ``path`` and return it read back (lineage cut at the files)."""
    writer = df.write
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not cols else df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new delimited text folder with header, keeping values byte for byte."""
    df.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **QUOTING).csv(path)


def unique_headers(headers: Iterable[str | None]) -> list[str]:
    """Headers as column names: the second of equal ones gets .1 appended, the third .2; an empty one is named by its position."""
    seen: dict[str, int] = {}
    out = []
    for at, header in enumerate(headers):
        header = header or f"_c{at}"
        n = seen[header] = seen.get(header, -1) + 1
        out.append(f"{header}.{n}" if n else header)
    return out


def infer_types(text: DataFrame) -> DataFrame:
    """Cast each text column whose values are all numbers; whole numbers with leading zeros are codes and stay text."""
    if not text.columns:
        return text
    cells = [F.nullif(F.trim(F.col(f"`{c}`")), F.lit("")) for c in text.columns]
    tests = [F.bool_and(c.rlike(kind)).alias(f"{name}{i}") for i, c in enumerate(cells) for name, kind in (("whole", WHOLE), ("number", NUMBER))]
    found = text.agg(*tests).first()
    kind = lambda i: "long" if found[f"whole{i}"] else "double" if found[f"number{i}"] else None
    return text.select(*[(c.cast(kind(i)) if kind(i) else F.col(f"`{name}`")).alias(name)
                         for i, (c, name) in enumerate(zip(cells, text.columns))])


def _one_line_rows(spark: SparkSession, path: str) -> bool:
    """Whether surely every line is a row; blank lines and carriage returns, which readers of pieces treat differently, rule it out."""
    line = F.col("value")
    return spark.read.text(path, lineSep="\n").where(~line.rlike(WHOLE_LINE) | line.rlike(r"^[\x00-\x20]+\z")).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, null_tokens: str | None = None) -> DataFrame:
    """Read a delimited text file or folder with header; values may hold delimiters, quotes and line breaks.

    Without a schema, columns are named by ``unique_headers`` and typed by ``infer_types``. Files are read in
    pieces if every line is a row. Otherwise only a file's beginning tells where rows end, and one task
    reads it; write such large tables as a folder of files.
    """
    options = dict(QUOTING, multiLine=not _one_line_rows(spark, path))
    if null_tokens is not None:
        options["nullValue"] = null_tokens
    if schema is not None:
        return spark.read.options(header=True, **options).schema(schema).csv(path)
    first = spark.read.options(**options).csv(path).head()
    names = unique_headers(first or [])
    cells = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
    return infer_types(spark.read.options(header=True, **options).schema(cells).csv(path).toDF(*names))


def required_scan(spark: SparkSession, path: str, schema: StructType, required: Iterable[str],
                  table: str = "table", fmt: str = "parquet") -> DataFrame:
    """Read with a declared schema and refuse the table if a present required column holds NULL."""
    df = spark.read.schema(schema).format(fmt).load(path)
    return require_columns(df, required, table)


def land_indicator_files(rows: DataFrame, landing_root: str) -> DataFrame:
    """Land each dataset of the long indicator table as its own table.

    Each landed table holds exactly its input rows as Entity, Code, Year and the value
    column under the dataset's header (NaN stored as NULL, nothing trimmed or dropped).
    Rows are staged once, partitioned by dataset, so every per-dataset table reads only
    its own partition. Returns (dataset, value_column, n_rows, n_entities).
    """
    spark = rows.sparkSession
    staged_path = f"{landing_root}/_by_dataset"
    staged = rows.select("dataset", "measure", "Entity", "Code", "Year",
                         F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"))
    staged.write.partitionBy("dataset").parquet(staged_path)
    landed = spark.read.parquet(staged_path)
    summary = landed.groupBy("dataset").agg(
        F.min("measure").alias("value_column"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Entity").alias("n_entities"),
    )
    # One row per dataset: the dataset list is a bounded catalogue, not data rows.
    for item in summary.select("dataset", "value_column").collect():
        (landed.where(F.col("dataset") == item["dataset"])
               .select("Entity", "Code", "Year", F.col("value").alias(item["value_column"]))
               .write.parquet(f"{landing_root}/{item['dataset']}"))
    return summary


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Names, without .csv, of the delimited files of a folder on any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path))
    return [n[:-len(".csv")] for n in names if n.endswith(".csv")]


def ingest_csv_folder(spark: SparkSession, folder: str, publish_as: Callable[[str, list[str]], Mapping[str, str]],
                      name: str = "ingested") -> DataFrame:
    """Clean every ``*.csv`` of a folder, rename its columns and write it as the current version of ``name``/<file>.

    ``publish_as(file, headers)`` gives new column names; headers that it leaves out stay. Returns one row per file and
    column: file, position from 1, header, column, n_rows, n_filled and n_distinct (numbers by value).
    """
    profiles = []
    for file in csv_files(spark, folder):
        table = clean_table(read_csv(spark, f"{folder.rstrip('/')}/{file}.csv"))
        headers = table.columns
        renamed = rename_columns(table, publish_as(file, headers))
        path = run_path(spark, name, file)
        write_csv(renamed, path)
        make_current(spark, f"{name}/{file}", path)
        profiles.append(_profile(renamed, file, headers))
    return reduce(DataFrame.unionAll, profiles)


def _profile(table: DataFrame, file: str, headers: list[str]) -> DataFrame:
    """Rows, filled and distinct values per column; equal values are counted together before they are shuffled."""
    value = lambda f: F.col(f"`{f.name}`") + F.lit(0.0) if isinstance(f.dataType, DoubleType) else F.col(f"`{f.name}`")
    cells = F.array(*[F.struct(F.lit(i).alias("position"), value(f).cast("string").alias("value"))
                      for i, f in enumerate(table.schema.fields, 1)])
    counts = (table.select(F.inline(cells)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("position").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"),
                                       F.count("value").alias("n_distinct")))
    columns = table.sparkSession.createDataFrame([(file, i, h, c) for i, (h, c) in enumerate(zip(headers, table.columns), 1)],
                                                 "file string, position int, header string, column string")
    return columns.join(counts, "position", "left").fillna(0, ["n_rows", "n_filled", "n_distinct"]).select(
        "file", "position", "header", "column", "n_rows", "n_filled", "n_distinct")
