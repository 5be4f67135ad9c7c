"""Compaction of the small files that repeated batch runs and streaming writes leave in a table."""

import math

from mealspark.sources.loads import LoadTable, load_of

TARGET_FILE_BYTES = 128 * 2**20

_PURPOSE = "compacted"


def compact(table: LoadTable, target_bytes: int = TARGET_FILE_BYTES) -> tuple[int, int]:
    """Compact files smaller than half of ``target_bytes`` and return the data file counts before and after.

    Rows are unchanged, and the old files stay active until the new ones are written and their row count is verified.
    Larger files are skipped, as is the output of a previous compaction until new small files arrive. The table tracks
    compacted loads, so a stream can append concurrently and replaying a batch later is a no-op.
    """
    sizes = table.file_sizes()
    small_files = {
        file: size for file, size in sizes.items() if size < target_bytes / 2
    }
    loads = set(map(load_of, small_files))
    if len(small_files) < 2 or (len(loads) == 1 and table.made_for(*loads, _PURPOSE)):
        return len(sizes), len(sizes)
    df = table.read_files(small_files)
    n_files = math.ceil(sum(small_files.values()) / target_bytes)
    # coalesce avoids a shuffle but cannot increase the partition count.
    compacted = (
        df.coalesce(n_files)
        if df.rdd.getNumPartitions() >= n_files
        else df.repartition(n_files)
    )
    table.swap(small_files, compacted, _PURPOSE, same_count=True)
    return len(sizes), len(table.file_sizes())
