"""Market-basket analysis: frequent product sets and pair association rules.

A basket is the set of distinct stock codes on one invoice. Tasks count sets and
pairs of frequent products as matrix products over many baskets, so no row is made
for any set or pair of a basket. Recommendations follow from the rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import deal_out
from tillroll.operators.scalars import broadcast_if_small
from tillroll.session import new_run_path

MIN_SUPPORT = 0.01
PRODUCT_BLOCK = 2048  # products whose pairs a task counts in one matrix
SETS_A_PASS = 2048  # frequent sets whose larger sets a task counts in one matrix
MAX_BROADCAST_RULES = 500_000


def baskets(tx: DataFrame, tasks: int | None = None) -> DataFrame:
    """The distinct products of each invoice."""
    lines = deal_out(tx.select("invoice", "stock_code"), ["invoice"], tasks)
    return lines.groupBy("invoice").agg(F.array_sort(F.collect_set("stock_code")).alias("items"))


def _extension_counter(codes: pa.Array, sets: np.ndarray):
    """Count how many baskets hold each set together with each product that comes after the set's last.

    `sets` has a row of numbers in `codes` for each set. Which baskets hold a set, and what
    else is in them, are two matrix products for many baskets.
    """
    count, size = sets.shape
    members = np.zeros((len(codes), count), np.float32)
    members[sets, np.arange(count)[:, None]] = 1

    def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((count, len(codes)))
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                items = batch.column("items").slice(start, 2048)
                number = pc.fill_null(pc.index_in(items.flatten(), codes), -1).to_numpy()
                basket = np.repeat(np.arange(len(items)), pc.list_value_length(items).to_numpy())
                inside = np.zeros((len(items), len(codes)), np.float32)
                inside[basket[number >= 0], number[number >= 0]] = 1
                counts += (inside @ members == size).astype(np.float32).T @ inside
        of, item = np.nonzero(counts * (np.arange(len(codes)) > sets[:, -1:]))
        columns = [of, item, counts[of, item].astype(np.int64)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["of", "item", "baskets"])

    return extensions


def frequent_itemsets(tx: DataFrame, min_support: float = 0.02, tasks: int | None = None) -> DataFrame:
    """All sets of products that at least `min_support` of the baskets hold.

    A frequent set without its last product is frequent too. So sets grow by one product a
    pass over the baskets, which are written once, until none is frequent. Every task
    knows the sets that grow; their number depends on the support, not on the number of baskets.
    """
    path = new_run_path(tx.sparkSession, "baskets")
    baskets(tx, tasks).select("items").write.parquet(path)
    stored = tx.sparkSession.read.parquet(path)
    total = stored.count()
    often = F.col("baskets") / F.lit(total) >= F.lit(float(min_support))
    single = stored.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("baskets")).where(often)
    level = [((row.item,), row.baskets) for row in single.collect()]
    found = []
    while level:
        found += level
        codes = sorted({code for items, _ in level for code in items})
        number = {code: i for i, code in enumerate(codes)}
        grown, size = [], len(level[0][0]) + 1
        for start in range(0, len(level), SETS_A_PASS):
            sets = [items for items, _ in level[start : start + SETS_A_PASS]]
            counter = _extension_counter(pa.array(codes), np.array([[number[code] for code in items] for items in sets]))
            counted = stored.where(F.size("items") >= size).mapInArrow(counter, "of long, item long, baskets long")
            counted = counted.groupBy("of", "item").agg(F.sum("baskets").alias("baskets")).where(often)
            grown += [((*sets[row.of], codes[row.item]), row.baskets) for row in counted.collect()]
        level = grown
    rows = [(list(items), len(items), n, n / total) for items, n in found]
    return tx.sparkSession.createDataFrame(rows, "items array<string>, size int, baskets bigint, support double")


def _pair_counter(blocks: int, size: int):
    """Count pairs of product numbers over baskets: one matrix product for many baskets, no row for any pair.

    With more than one block of products, a basket comes once for each pair of
    blocks it touches, and a task holds the counts of one such pair at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, current = None, None

        def found() -> pa.RecordBatch:
            left, right = np.nonzero(np.triu(counts, 1) if current // blocks == current % blocks else counts)
            columns = [left + current // blocks * size, right + current % blocks * size, counts[left, right].astype(np.int64)]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "both"])

        for batch in batches:
            parts = batch.column("part").to_numpy()
            for part in np.unique(parts):
                own = batch.filter(pa.array(parts == part))
                if part != current:
                    if counts is not None:
                        yield found()
                    counts, current = np.zeros((size, size)), part
                for start in range(0, own.num_rows, 2048):
                    items = own.column("items").slice(start, 2048)
                    number = items.flatten().to_numpy()
                    basket = np.repeat(np.arange(len(items)), pc.list_value_length(items).to_numpy())
                    sides = []
                    for block in (part // blocks, part % blocks):
                        inside = number // size == block
                        side = np.zeros((len(items), size), np.float32)
                        side[basket[inside], number[inside] % size] = 1
                        sides.append(side)
                    counts += sides[0].T @ sides[1]
        if counts is not None:
            yield found()

    return count


def pair_counts(tx: DataFrame, min_support: float, block: int = PRODUCT_BLOCK, tasks: int | None = None) -> DataFrame:
    """Product pairs (a < b) in at least `min_support` of the baskets: both, n_a, n_b and the basket count.

    Only products that are frequent themselves can form such a pair. Their supports
    add up to less than the mean basket size, so there are at most that many
    divided by `min_support`, however large the data.
    """
    path = new_run_path(tx.sparkSession, "baskets")
    deal_out(tx.select("invoice", "stock_code"), ["invoice"], tasks).distinct().write.parquet(path)
    lines = tx.sparkSession.read.parquet(path)
    baskets = lines.agg(F.count_distinct("invoice")).first()[0]
    products = lines.groupBy("stock_code").agg(F.count("*").alias("n"))
    frequent = products.where(F.col("n") / F.lit(baskets) >= F.lit(float(min_support))).orderBy("stock_code").collect()
    codes = tx.sparkSession.createDataFrame(
        [(i, row.stock_code, row.n) for i, row in enumerate(frequent)], "number long, stock_code string, n long"
    )
    blocks = max(1, -(-len(frequent) // block))
    size = min(block, max(1, len(frequent)))
    items = lines.join(F.broadcast(codes), "stock_code").groupBy("invoice").agg(F.collect_list("number").alias("items"))
    items = items.where(F.size("items") > 1)
    if blocks == 1:
        items = items.select("items", F.lit(0).alias("part"))
    else:
        own = F.array_distinct(F.transform("items", lambda i: F.floor(i / size)))
        pairs = F.flatten(F.transform(own, lambda i: F.transform(F.filter(own, lambda j: j >= i), lambda j: (i * blocks + j).cast("int"))))
        items = items.select("items", F.explode(pairs).alias("part"))
        items = items.repartition("part", F.pmod(F.hash("items"), F.lit(8))).sortWithinPartitions("part")
    counted = items.mapInArrow(_pair_counter(blocks, size), "a long, b long, both long")
    counted = counted.groupBy("a", "b").agg(F.sum("both").alias("both")).where(F.col("both") / F.lit(baskets) >= F.lit(float(min_support)))
    a, b = (codes.select(F.col("number").alias(k), F.col("stock_code").alias(f"code_{k}"), F.col("n").alias(f"n_{k}")) for k in "ab")
    return counted.join(F.broadcast(a), "a").join(F.broadcast(b), "b").select(
        F.col("code_a").alias("a"), F.col("code_b").alias("b"), "both", "n_a", "n_b", F.lit(baskets).alias("baskets")
    )


def pair_rules(pairs: DataFrame) -> DataFrame:
    """Both directions of each pair: (antecedent, consequent) with the counts their measures come from."""
    kept = F.col("both"), F.col("baskets")
    there = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), F.col("n_a").alias("n"), F.col("n_b").alias("m"), *kept)
    back = pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), F.col("n_b").alias("n"), F.col("n_a").alias("m"), *kept)
    return there.unionByName(back)


def market_basket_pairs(tx: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    confidence = F.col("both") / F.col("n")
    return pair_rules(pair_counts(tx, min_support)).select(
        "antecedent", "consequent", F.col("both").alias("baskets"), (F.col("both") / F.col("baskets")).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("m") / F.col("baskets"))).alias("lift"),
    )


def cross_sell_recommendations(bought: DataFrame, rules: DataFrame, n: int = 5, tasks: int | None = None) -> DataFrame:
    """The `n` best products for each customer that go with what they bought and that they haven't bought.

    `bought` has (customer_id, stock_code), `rules` comes from
    `pair_rules`. A product counts with the strongest rule that leads to it, ties by
    antecedent; products rank by confidence, ties by code. Confidences are
    compared as decimals of 19 places, which tell apart all ratios of up to three
    billion baskets.

    What a customer bought is brought together first. The many products that rules
    lead to, and those among them that the customer has, stay in that task.
    """
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    rules = rules.select(
        "antecedent", "consequent", (F.col("both") / F.col("n")).alias("confidence"), (whole("both") / whole("n")).alias("exact")
    ).checkpoint()
    # A product leads to itself without a reason: so a customer's own products are known.
    itself = rules.select(F.col("consequent").alias("antecedent"), "consequent").distinct()
    rules = broadcast_if_small(rules.unionByName(itself, allowMissingColumns=True), MAX_BROADCAST_RULES)
    # The strongest rule is the least struct: highest confidence first, then the lowest antecedent.
    reason = F.struct((-F.col("exact")).alias("order"), F.col("antecedent").alias("because_of"), "confidence")
    found = deal_out(bought.withColumnRenamed("stock_code", "antecedent"), ["customer_id"], tasks).join(rules, "antecedent")
    found = found.groupBy("customer_id", F.col("consequent").alias("stock_code")).agg(
        F.min(F.when(F.col("exact").isNotNull(), reason)).alias("reason"), F.max(F.col("exact").isNull()).alias("own")
    )
    best = Window.partitionBy("customer_id").orderBy("reason.order", "stock_code")
    return found.where(~F.col("own")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "customer_id", "rank", "stock_code", "reason.confidence", "reason.because_of"
    )


def _pairs_sql() -> tuple[str, str]:
    from tillroll.functions.sqltext import with_clean_tables

    pairs = with_clean_tables(
        """
, bi AS (SELECT DISTINCT invoice, stock_code FROM tx),
nb AS (SELECT count(DISTINCT invoice) AS b FROM bi),
cnt AS (SELECT stock_code, count(*) AS n FROM bi GROUP BY 1),
pr AS (SELECT x.stock_code AS antecedent, y.stock_code AS consequent, count(*) AS both
       FROM bi x JOIN bi y ON x.invoice = y.invoice AND x.stock_code <> y.stock_code GROUP BY 1, 2)
SELECT pr.antecedent, pr.consequent, CAST(pr.both AS BIGINT) AS baskets, pr.both / nb.b AS support,
       pr.both / ca.n AS confidence, (pr.both / ca.n) / (cc.n / nb.b) AS lift
FROM pr, nb, cnt ca, cnt cc
WHERE ca.stock_code = pr.antecedent AND cc.stock_code = pr.consequent AND pr.both / nb.b >= 0.01"""
    )
    advice = with_clean_tables(
        f"""
, rules AS ({pairs}),
own AS (SELECT DISTINCT customer_id, stock_code FROM tx),
led AS (SELECT own.customer_id, r.consequent AS stock_code, r.confidence, r.antecedent,
               row_number() OVER (PARTITION BY own.customer_id, r.consequent ORDER BY r.confidence DESC, r.antecedent) AS i
        FROM own JOIN rules r ON r.antecedent = own.stock_code),
new AS (SELECT led.*, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS rank
        FROM led ANTI JOIN own USING (customer_id, stock_code) WHERE i = 1)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, stock_code, confidence, antecedent AS because_of FROM new WHERE rank <= 5"""
    )
    return pairs, advice


# Reference SQL (DuckDB): all co-occurring pairs counted by a self-join, and what they recommend.
MARKET_BASKET_PAIRS_SQL, CROSS_SELL_RECOMMENDATIONS_SQL = _pairs_sql()
