"""A persisted Bloom filter of stored ids (two bytes each) that lets most new rows skip a lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import bloom
from tillbook.operators.joins import lookup_join, bloom_semi_join
from tillbook.sources.transactions import IncrementalTable, TransactionTable

# Filter capacity as a multiple of the initial row count, leaving room for later loads.
_HEADROOM = 1.25


class IdBloomFilter(IncrementalTable):
    """A Bloom filter of a transaction table's ids.

    Every row stores the filter size in `blocks` and the cumulative id count at write time in `ids`.
    Constant columns take negligible space in Parquet.
    """

    schema = ", ".join(
        f"{column} bigint" for column in ("blocks", "ids", "block", *bloom.WORDS)
    )

    def refresh(self, table: TransactionTable) -> None:
        """Add the ids stored since the last refresh.

        The filter is rebuilt if its capacity is exceeded or the source lineage has changed.
        """
        lineage, version = self._state_of(table)
        if (processed_version := self.reached(lineage, version)) == version:
            return
        num_blocks, num_ids = self._extent() if processed_version else (0, 0)
        num_ids += table.added_between(processed_version, version).count()
        if bloom.get_block_count(num_ids) > num_blocks:
            processed_version = 0
            num_blocks = bloom.get_block_count(int(num_ids * _HEADROOM))
        words_df = bloom.build(
            table.added_between(processed_version, version), ["id"], num_blocks
        )
        commit_args = self._next_commit(lineage, version, anew=not processed_version)
        self._commit(
            words_df.withColumns({"blocks": F.lit(num_blocks), "ids": F.lit(num_ids)}),
            *commit_args,
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Probe the filter with the string `id` column and add a `maybe_stored` flag.

        It is true for all ids stored as of the last refresh. The false positive rate is about 0.1%.
        """
        hashed_df = bloom.locate(df, ["id"], self._extent()[0])
        blocks_df = bloom_semi_join(self.read(), hashed_df, ["block"])
        words_df = blocks_df.groupBy("block").agg(
            *(F.bit_or(w).alias(w) for w in bloom.WORDS)
        )
        probed_df = lookup_join(hashed_df, words_df, ["block"], "left")
        return probed_df.select(
            *df.columns, bloom.might_contain().alias("maybe_stored")
        )

    def _extent(self) -> tuple[int, int]:
        num_blocks, num_ids = self.read().agg(F.max("blocks"), F.max("ids")).first()
        return num_blocks or 1, num_ids or 0
