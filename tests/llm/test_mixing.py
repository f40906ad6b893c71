"""Quotas of a source mix against a loop that takes the highest quotient each time."""

import heapq
import random
from collections import Counter

from corpus import rows_of

from tillroll.llm.mixing import mix_sources


def quotas(targets, blocks):
    """Blocks by source when each goes to the source with the highest quotient."""
    given, heap = Counter(), [(-t, s) for s, t in targets.items()]
    heapq.heapify(heap)
    for _ in range(blocks):
        _, source = heapq.heappop(heap)
        given[source] += 1
        heapq.heappush(heap, (-targets[source] / (2 * given[source] + 1), source))
    return given


def mixed(spark, sizes, **options):
    rows = [(i, source, " ".join(["w"] * min(40, n - k))) for source, n in sizes.items() for i, k in enumerate(range(0, n, 40))]
    rows = [(i, source, text) for i, (_, source, text) in enumerate(rows)]
    source_of = {i: source for i, source, _ in rows}
    taken, by_shard, target = Counter(), Counter(), {}
    for r in rows_of(mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), **options)):
        source = source_of[r["doc_id"]]
        taken[source] += r["taken"]
        target[source] = r["target"]
        for piece in r["pieces"]:
            by_shard[piece["shard"], source] += piece["n_words"]
    return taken, by_shard, target


def test_blocks_go_to_the_highest_quotients_shard_by_shard(spark):
    rng = random.Random(3)
    sizes = {f"s{i:02d}": rng.randint(700, 9000) for i in range(23)}
    weights = [20 + i for i in range(23)]  # all different, so that no two quotients are equal
    taken, by_shard, target = mixed(spark, sizes, shards=4, weights=weights)
    total = sum(target.values())
    before = Counter()
    for shard in range(4):
        upto = quotas(target, round(total * (shard + 1) / (4 * 32)))
        for source, size in sizes.items():
            want = min(upto[source] * 32, 2 * size) - min(before[source] * 32, 2 * size)
            assert by_shard[shard, source] == want
        before = upto
    assert taken == Counter({s: min(n * 32, 2 * sizes[s]) for s, n in before.items()})


def test_many_small_sources_all_come_near_their_targets(spark):
    taken, _, target = mixed(spark, {f"s{i:03d}": 10 for i in range(300)})
    assert sum(taken.values()) == 4500
    assert all(abs(taken[s] - t) < 1 for s, t in target.items())


def test_texts_without_words_give_an_empty_mix(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, " \n"), (2, None, " \n")], "doc_id long, source string, text string")
    assert [(r["size"], r["taken"], r["pieces"]) for r in rows_of(mix_sources(rows))] == [(0, 0, [])] * 3
