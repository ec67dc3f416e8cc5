"""Mix the sources of a corpus to target weights, by Sainte-Laguë apportionment.

The mix consists of blocks of equally many words. Sources get blocks by the method of highest
quotients: each block goes to the source with the highest target / (2 * blocks so far + 1). The
blocks of a source are dealt to its shards in the same way. A shard is a seeded share of the
source's documents, laid end to end in a seeded order; its quota of blocks is chosen from a seeded
start, evenly over the shard. All of this is DataFrame expressions, and no shard is larger than
``DOCUMENTS_PER_SHARD`` documents or so, whatever the size of its source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
DOCUMENTS_PER_SHARD = 1_000


def repeating_weights(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), source: str = "source") -> DataFrame:
    """``source`` and ``weight``: the weights in turn, for sources in code point order, null last."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    return documents.select(F.col(source).alias("source")).distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))


def capped_targets(sources: DataFrame, most_copies: int) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``most_copies`` times its size.

    What sources can't take is shared among the others. Taken in order of size by weight, capping a
    source raises the share for each unit of weight left as long as its cap is too small, and lowers
    it from then on; so the highest of these shares is the final one.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - most_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    shares = sources.withColumn("_share", left / F.sum("weight").over(after))
    target = F.least(most_copies * F.col("source_size"), F.col("weight") * F.max("_share").over(everything))
    return shares.withColumn("target", target.cast("double")).drop("_share")


def apportion(parties: DataFrame, name: str, votes: str, seats: str, awarded: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``awarded``: how many of ``seats`` each party gets by its ``votes`` (Sainte-Laguë).

    ``seats`` is the same for all parties of a group ``within``. Dividing all votes by one number
    and rounding gives each of m parties at most half a seat too many or too few. So a divisor for m / 2 seats
    fewer gives only seats that are certain, and one for m / 2 seats more gives all that are
    possible: only the quotients between them are ranked. Ties go to smaller names.
    """
    group = Window.partitionBy(*within)
    half = F.count("*").over(group) / 2
    each = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(group)), F.lit(0.0))
    # one seat of leeway on either side for rounding errors
    parties = parties.withColumns({
        "_sure": F.greatest(F.floor(each * (F.col(seats) - half) + 0.5) - 1, F.lit(0)),
        "_possible": F.floor(each * (F.col(seats) + half) + 0.5) + 1,
    })
    left = F.col(seats) - F.sum("_sure").over(group)
    open_seats = parties.withColumn("_left", left).withColumn("_seat", F.explode(F.sequence("_sure", "_possible")))
    best = Window.partitionBy(*within).orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), F.col(name).asc_nulls_last(), "_seat")
    won = open_seats.withColumn("_won", (F.row_number().over(best) <= F.col("_left")).cast("bigint"))
    kept = [c for c in parties.columns if c not in ("_sure", "_possible")]
    return won.groupBy(*kept, "_sure").agg(F.sum("_won").alias("_won")).select(*kept, (F.col("_sure") + F.col("_won")).alias(awarded))


def _words_taken(place: Column) -> Column:
    """Words that the chosen blocks take, repeats counted, of the first ``place`` words of a shard."""
    blocks, quota = F.col("blocks"), F.col("quota")
    block = F.least(F.floor(place / BLOCK_WORDS), blocks - 1)

    def copies_before(number: Column) -> Column:  # each block equally often, and some of them once more
        return number * F.floor(quota / blocks) + F.floor((number * F.pmod(quota, blocks) + F.col("first")) / blocks)

    return BLOCK_WORDS * copies_before(block) + (place - BLOCK_WORDS * block) * (copies_before(block + 1) - copies_before(block))


def mix_sources(
    documents: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
    most_copies: int = 3, seed: int = 0,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weights`` has a positive ``weight`` for every ``source``. The mix is as long as the corpus and
    repeats no word more than ``most_copies`` times. One row for each document: ``key``, ``size`` (its
    words), ``source_size``, ``target`` (of its source) and ``taken``. The same seed gives the same
    mix. A null text has no words; a null source is a source. Repeated rows count like any others;
    which of them is taken where two are equal makes no difference.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = documents.select(
        F.col(key).alias("_key"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw")
    ).checkpoint()  # words are counted once

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).withColumnRenamed("source", "_source")
    sources = sources.join(weights, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    all_blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / BLOCK_WORDS).cast("bigint")
    sources = apportion(capped_targets(sources, most_copies).withColumn("all_blocks", all_blocks), "source", "target", "all_blocks", "source_blocks")
    sources = sources.withColumn("shards", F.ceil(F.col("documents") / DOCUMENTS_PER_SHARD)).withColumnRenamed("source", "_source").checkpoint()

    placed = sizes.join(sources.select("_source", "shards"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("shard", F.pmod("draw", "shards")).drop("shards")
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    shards = shards.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    blocks = F.greatest(F.round(F.col("shard_size") / BLOCK_WORDS), F.lit(1)).cast("bigint")  # the last takes what is left
    quotas = apportion(shards, "shard", "shard_size", "source_blocks", "quota", within=["source"]).withColumn("blocks", blocks)
    quotas = quotas.select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target", "blocks",
        F.least("quota", most_copies * F.col("blocks")).alias("quota"), F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks")).alias("first"),
    )

    laid = Window.partitionBy("source", "shard").orderBy("draw", "_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid_out = placed.withColumn("end", F.sum("size").over(laid))
    found = laid_out.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    taken = _words_taken(F.col("end")) - _words_taken(F.col("end") - F.col("size"))
    return found.select(F.col("_key").alias(key), "size", "source_size", "target", taken.cast("bigint").alias("taken"))
