"""Row numbers, stored intermediate tables and connected components for corpus tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import run_folder

BROADCAST_FILES = 1_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet into the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _is_whole_table(df: DataFrame) -> bool:
    """Whether `df` is a table just as it is read from its files, with no filter or other step after it."""
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        return False
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def with_row_numbers(df: DataFrame, column: str = "row_number") -> DataFrame:
    """Number the rows of a table from 0 without gaps and without moving any of them.

    A row's number is its place in its file plus the rows of all files before it by path, so it
    stays the same however Spark splits the files over tasks, also when a task runs again. The
    only thing gathered is one count per file. A frame that is not a whole table as read from its
    files is stored first, as places in a file only fit all of its rows, each taken once.
    """
    if not _is_whole_table(df):
        df = stored(df, "numbered-rows")
    place = df.metadataColumn("_metadata")
    path, index = place["file_path"], place["row_index"]
    file, first = unused_name(df, "file_of_row"), unused_name(df, "first_row_of_file")
    counts = df.select(path.alias(file)).groupBy(file).count().collect()
    firsts, total = [], 0
    for row in sorted(counts, key=lambda r: r[0]):
        firsts.append((row[0], total))
        total += row[1]
    files = df.sparkSession.createDataFrame(firsts, f"`{file}` string, `{first}` bigint")
    if len(firsts) <= BROADCAST_FILES:
        files = F.broadcast(files)
    keep = [F.col(f"`{c}`") for c in df.columns]
    at = unused_name(df, "place_in_file")
    placed = df.select(*keep, path.alias(file), index.alias(at))
    return placed.join(files, file).select(*keep, (F.col(first) + F.col(at)).alias(column))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` pairs of doc_id and 0/1 label, by hash of doc_id, ready to send to every task.

    Rows without a doc_id or a label are left out; of repeated doc_ids the largest label counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
    return F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph whose edges are pairs of bigint columns (a, b).

    Returns (node, component) for every node with an edge to another one; the component is its
    smallest node. Each pass hangs all neighbours of a node under the smallest of them (first
    those above the node, then those below), so the number of passes grows with the logarithm of
    the longest path, and a pass makes no more edges than it was given.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = size
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select("e.*")
        edges = stored(lower.where("a <> b").distinct(), "components")
