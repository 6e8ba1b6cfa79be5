"""MinHash over character trigrams.

This is the one function that runs outside the JVM. It needs about a hundred hashes per trigram,
which Spark's interpreted array functions compute dozens of times slower than NumPy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def minhash_buckets(text: Column | str, bands: int, hashes_per_band: int) -> Column:
    """Return one LSH bucket id per band. The text must have at least three code points.

    Two texts collide in a given band with probability ``similarity ** hashes_per_band``.
    """
    rng = np.random.default_rng(0)
    odd_multipliers = (
        rng.integers(0, 2**63, (bands, hashes_per_band), np.uint64) * 2 + 1
    )
    mix_constant = np.uint64(0x9E3779B97F4A7C15)

    @arrow_udf("array<bigint>")
    def buckets(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        ends = np.cumsum(lengths)
        code_points = np.frombuffer(
            ("".join(strings) + "  ").encode("utf-32-le"), np.uint32
        )
        code_points = code_points.astype(np.uint64)
        # Pack three 21-bit code points into one integer, then drop trigrams that span two texts.
        trigrams = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        trigrams = np.delete(trigrams, np.concatenate([ends - 2, ends - 1]))
        for _ in range(2):
            trigrams = (trigrams ^ trigrams >> 31) * mix_constant
        starts = np.cumsum(lengths - 2) - (lengths - 2)

        bucket_ids = np.zeros((bands, len(strings)), np.uint64)
        for band, multipliers in enumerate(odd_multipliers):
            for multiplier in multipliers:
                min_hashes = np.minimum.reduceat(trigrams * multiplier, starts)
                bucket_ids[band] = bucket_ids[band] * mix_constant + min_hashes
        offsets = np.arange(len(strings) + 1, dtype=np.int32) * bands
        return pa.ListArray.from_arrays(offsets, bucket_ids.T.ravel().view(np.int64))

    return buckets(text)
