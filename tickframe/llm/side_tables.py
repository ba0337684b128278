"""Look up entries of a side table that is too large to broadcast, without shuffling the texts.

A regular join would shuffle every text. Instead, only the keys are joined, to find the input file
of each entry, and the entries are written out bucketed by that file. A task that scans a file then
reads only that file's entries from the shared folder through ``pyarrow.fs``. A file never has more
entries than rows, and no text is shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.dataset import dataset
from pyarrow.fs import FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickframe.sources.folders import arrow_uri, scratch_folder
from tickframe.sources.partitions import BUCKET, HashBuckets, write_buckets

_ENTRIES_PER_BUCKET = 500_000


def _read_file_entries(
    uri: str, schema: pa.Schema, bucket: int, file_hash: int
) -> pa.Table:
    file_system, root = FileSystem.from_uri(uri)
    if (
        file_system.get_file_info(folder := f"{root}/{BUCKET}={bucket}").type
        == FileType.NotFound
    ):
        return schema.empty_table()
    stored = dataset(folder, filesystem=file_system, format="parquet")
    return stored.to_table(schema.names, pc.field("input_file") == file_hash).cast(
        schema
    )


def lookup_by_input_file(rows: DataFrame, stored: DataFrame, key: str) -> Column | None:
    """Return a struct column for ``rows`` holding the ``stored`` row that matches on ``key``.

    The struct is null where there is no match. Keys are compared with null-safe equality. Returns
    None if ``rows`` is not read directly from files.
    """
    try:
        file_hash = F.xxhash64(rows.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return None
    spark = rows.sparkSession
    join_key = F.col(key).cast(stored.schema[key].dataType)
    file_keys = rows.select(file_hash.alias("input_file"), join_key.alias("wanted"))
    entries = file_keys.join(stored, F.col("wanted").eqNullSafe(F.col(key))).drop(
        "wanted"
    )
    buckets = HashBuckets.at_least("input_file", stored.count() // _ENTRIES_PER_BUCKET)
    write_buckets(entries, folder := scratch_folder(spark, "entries-by-file"), buckets)
    uri = arrow_uri(spark, folder)
    schema = to_arrow_schema(stored.schema)

    @F.arrow_udf(stored.schema)
    def look_up(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_location = None
        for bucket_ids, file_hashes, keys in batches:
            matches = []
            for start, end in pairwise(
                [0, *pc.run_end_encode(file_hashes).run_ends.to_pylist()]
            ):
                if cached_location != (
                    location := (bucket_ids[start].as_py(), file_hashes[start].as_py())
                ):
                    cached_location, table = location, _read_file_entries(
                        uri, schema, *location
                    )
                    columns = [column.combine_chunks() for column in table.columns]
                    file_entries = pa.StructArray.from_arrays(
                        columns, fields=list(schema)
                    )
                matches.append(
                    file_entries.take(
                        pc.index_in(keys[start:end], file_entries.field(key))
                    )
                )
            yield pa.concat_arrays(matches)

    return look_up(F.pmod(F.hash(file_hash), F.lit(buckets.count)), file_hash, join_key)
