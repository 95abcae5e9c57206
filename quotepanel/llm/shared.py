"""Small helpers of the text operators: stored intermediates, words, local names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import finalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotepanel.session import scratch_dir

#: ASCII white space, as a Java character class: blank, tab, line feed, vertical tab, form feed, return.
SPACES = "[ \\t\\n\\x0B\\f\\r]"
#: Array elements that ``running`` and its users handle together.
BLOCK = 256
#: Folders of the tables that this process has stored and not discarded.
_own_folders: dict[int, str] = {}


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One input table of text data, ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The files outlive lost executors, later steps start from them instead of
    recomputing, and their size lets Catalyst choose between a broadcast and
    a sort-merge join.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _own_folders[id(table)] = path
    finalize(table, _own_folders.pop, id(table), None)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has returned and that nothing will read again.

    The driver's garbage collection then lets Spark delete the shuffles that
    made them, which it otherwise keeps for as long as memory lasts.
    """
    for table in tables:
        context, path = table.sparkSession.sparkContext, _own_folders.pop(id(table))
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    context._jvm.System.gc()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once, also where lambdas inside it use the value."""
    return F.transform(F.array(value), body)[0]


def in_blocks(values: Column) -> Column:
    """An array as an array of arrays of ``BLOCK`` elements; the last may be shorter, the only one of no elements is empty."""
    return let(values, lambda v: F.transform(F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(BLOCK)),
                                             lambda at: F.slice(v, at + 1, F.lit(BLOCK))))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, what ``combine`` makes of all up to it (running sums, running maxima).

    An array that grows by one element is copied each time, so each block is
    worked out on its own and long arrays don't take quadratic time.
    """
    def after(before: Column, x: Column) -> Column:
        return F.coalesce(combine(before, x), x)

    def short(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"),
                           lambda out, x: F.concat(out, F.array(after(F.get(out, F.size(out) - 1), x))))

    return let(F.transform(in_blocks(values), short), lambda blocks: let(
        short(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1))), lambda ends: F.flatten(
            F.transform(blocks, lambda b, i: let(F.get(ends, i - 1), lambda before: F.transform(b, lambda x: after(before, x)))))))


def joined_spans(spans: Column) -> Column:
    """Spans (start, end) in order, joined where they overlap or meet."""
    def joined(own: Column, ends: Column) -> Column:
        firsts = F.filter(F.transform(own, lambda x, i: F.struct(x["start"].alias("start"), i.alias("i"))),
                          lambda x: (x["i"] == 0) | (x["start"] > F.get(ends, x["i"] - 1)))
        return let(firsts, lambda f: F.transform(f, lambda x, n: F.struct(
            x["start"].alias("start"), F.get(ends, F.coalesce(F.get(f, n + 1)["i"], F.size(ends)) - 1).alias("end"))))

    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))))
    return let(ordered, lambda own: let(running(F.transform(own, lambda x: x["end"]), F.greatest), lambda ends: joined(own, ends)))


def text_of(column: str = "text") -> Column:
    """The text column as a string; a null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs without ASCII white space."""
    return F.array_remove(F.split(text, SPACES + "+"), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def in_parts(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts of at most ``most`` bytes, or of one row where that has more."""
    if batch.num_rows < 2 or batch.nbytes <= most:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from in_parts(batch.slice(0, half), most)
        yield from in_parts(batch.slice(half), most)


def python_columns(df: DataFrame, source: str | tuple[str, ...], added: str, compute: Callable, keep_source: bool = False,
                   part_bytes: int | None = None) -> DataFrame:
    """``df`` with the columns ``added`` (DDL) that ``compute`` derives from those in ``source``.

    ``compute`` gets one list of values per source column for each Arrow batch
    (a null stays None) and returns one list or Arrow array per added column.
    With ``part_bytes`` it gets large batches in parts of that size, so that a
    worker's memory doesn't grow with the length of the texts.
    The other columns pass through; those with an added name are replaced.
    """
    sources = [source] if isinstance(source, str) else list(source)
    types = T.StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in types.names and (keep_source or c not in sources)]
    df = df.select(*kept, *(F.col(c).alias(f"__source{i}") for i, c in enumerate(sources)))
    schema = T.StructType([*df.schema.fields[:len(kept)], *types.fields])
    arrow = to_arrow_schema(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in (in_parts(whole, part_bytes) if part_bytes else [whole])):
            made = compute(*(column.to_pylist() for column in batch.columns[len(kept):]))
            made = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(made, arrow)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], names=schema.names)

    return df.mapInArrow(run, schema)
