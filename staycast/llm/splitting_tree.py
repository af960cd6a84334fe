"""Allocate each source's quota of draws to shards with a tree of multivariate hypergeometric splits, in Spark SQL.

If all draws were randomly permuted and split into equal shards, the per-source counts in the left half of the shards
would be multivariate hypergeometric. Sampling those counts directly and recursing into each half is equivalent to a
full shuffle, but moves only counts. Every random number is derived by hashing its position in the tree.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Each tree node has one row per *band*, a group of this many sources.
_SOURCES_PER_BAND = 1024

# By Hoeffding's bound, a hypergeometric count deviates from its mean by more than this multiple of sqrt(range) with
# probability below 1e-21, which is negligible at double precision.
_TAIL_CUTOFF = 5

_SHUFFLE_ROUNDS = 64


def allocate_shard_quotas(
    quotas: DataFrame, total_draws: int, n_shards: int, seed: int
) -> DataFrame:
    """Return the draw range for each ``shard`` and ``source_rank``, as offset ``first_draw`` and length ``draws``.

    ``quotas`` holds each source's number of ``draws``, which sum to ``total_draws``. Shard sizes differ by at most
    one draw, and each source's ranges are disjoint and cover its quota.
    """
    nodes = (
        quotas.groupBy(expr(f"source_rank DIV {_SOURCES_PER_BAND} AS band"))
        .agg(expr("array_sort(collect_list(struct(source_rank, draws))) AS quotas"))
        .selectExpr(
            "band",
            "quotas.source_rank AS sources",
            "0L AS low",
            f"{n_shards}L AS high",
            "quotas.draws AS counts",
            "array_repeat(0L, size(quotas)) AS firsts",
        )
    )
    for _ in range((n_shards - 1).bit_length()):
        nodes = _split_nodes(nodes, total_draws, n_shards, seed)
    ranges = "inline(arrays_zip(sources, firsts, counts)) AS (source_rank, first_draw, draws)"
    return nodes.selectExpr("int(low) AS shard", ranges).filter("draws > 0")


def hypergeometric(successes: str, population: str, sample: str, seed: str) -> str:
    """Build SQL for a hypergeometric draw: how many ``successes`` fall in a random ``sample`` of ``population``.

    Sampling is without replacement. The expression iterates over the possible counts, computes each log-probability
    from the previous one, and selects a count with the Gumbel-max trick.
    """
    mean = f"double({sample}) * {successes} / greatest({population}, 1)"
    margin = f"{_TAIL_CUTOFF} * sqrt(least({successes}, {population} - {successes}, {sample}, {population} - {sample}))"
    lower_bound = (
        f"greatest(0L, {sample} + {successes} - {population}, floor({mean} - {margin}))"
    )
    upper_bound = f"least({successes}, {sample}, ceil({mean} + {margin}))"
    uniform = f"(double(shiftrightunsigned(xxhash64({seed}, k), 12)) + 0.5D) / {2**52}"
    ratio = f"double({successes} - k) * ({sample} - k) / (k + 1) / ({population} - {successes} - {sample} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('weight', 0D, 'best', named_struct('noisy', double('-inf'), 'count', 0L)),
        (walk, k) -> named_struct(
            'weight', walk.weight + ln({ratio}),
            'best', greatest(walk.best, named_struct('noisy', walk.weight - ln(-ln({uniform})), 'count', k))),
        walk -> walk.best.count)"""


def permute_index(index: str, size: str, seed: str) -> str:
    """Build SQL that maps an index through a random permutation of 0 to ``size`` - 1, with no lookup table or sort.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, "An Enciphering Scheme Based on a Card Shuffle", 2012).
    """
    partner = f"pmod(pmod(xxhash64({seed}, step), {size}) - card, {size})"
    swapped = (
        f"if(xxhash64({seed}, step, greatest(card, {partner})) < 0, {partner}, card)"
    )
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (card, step) -> {swapped})"


def _split_nodes(
    nodes: DataFrame, total_draws: int, n_shards: int, seed: int
) -> DataFrame:
    """Bisect each node's shard range, allocating the left child's draws across bands and then within each band."""

    def count_draws(low: str, high: str) -> str:
        base_size, remainder = divmod(total_draws, n_shards)
        return f"({high} - {low}) * {base_size}L + least({high}, {remainder}) - least({low}, {remainder})"

    node_seed = f"{seed}, low, high"
    band_draws = _multivariate_hypergeometric(
        "bands_so_far",
        count_draws("low", "high"),
        count_draws("low", "middle"),
        f"{node_seed}, -1L",
    )
    left = "struct(low, middle AS high, to_left AS counts, firsts)"
    right = """struct(middle AS low, high, zip_with(counts, to_left, (n, m) -> n - m) AS counts,
        zip_with(firsts, to_left, (n, m) -> n + m) AS firsts)"""
    return (
        nodes.selectExpr(
            "*",
            "(low + high) DIV 2 AS middle",
            "aggregate(counts, 0L, (n, m) -> n + m) AS held",
        )
        .selectExpr(
            "*",
            "collect_list(held) OVER (PARTITION BY low ORDER BY band) AS bands_so_far",
        )
        .selectExpr("*", f"element_at({band_draws}, -1) AS share")
        .selectExpr(
            "*",
            f"{_multivariate_hypergeometric('counts', 'held', 'share', f'{node_seed}, band')} AS to_left",
        )
        .selectExpr("band", "sources", f"inline(array({left}, {right}))")
        .filter("low < high")
    )


def _multivariate_hypergeometric(
    counts: str, population: str, sample: str, seed: str
) -> str:
    """Build SQL for a multivariate hypergeometric sample, drawing each category conditional on the previous ones."""
    draw = hypergeometric(
        "marked", "urn.population", "urn.sample", f"{seed}, size(urn.picks)"
    )
    return f"""aggregate(
        {counts},
        named_struct('population', {population}, 'sample', {sample}, 'picks', cast(array() AS array<long>)),
        (urn, marked) -> transform(array({draw}), pick -> named_struct(
            'population', urn.population - marked,
            'sample', urn.sample - pick,
            'picks', concat(urn.picks, array(pick))))[0],
        urn -> urn.picks)"""
