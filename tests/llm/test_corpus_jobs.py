"""The corpus jobs over a folder of tables: counts and digests, worked out again in plain Python."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

from corpus import ASCII_LOWER, documents, rows_of

from tillroll.llm import queries

RULES = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def _digest(text):
    return sha256(text.encode()).hexdigest()


def test_digests_of_secrets_lines_and_shards(spark, tmp_path):
    # All credentials here are made up for the test.
    line = "One line that at least three documents share."
    odd = [
        f"{line}\né Token: 'abcdefgh' AKIA{'Q7' * 8}", f" {line.upper()}\t\nsecret = short", f"{line}\napi_key={'0a' * 20}", f"end\n{line}",
    ]
    docs = documents(spark)
    some = docs.limit(1).drop("doc_id", "text")
    extra = spark.createDataFrame([(10_000 + i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    docs.unionByName(extra.join(some), allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in rows_of(spark.read.parquet(str(tmp_path / "documents.parquet")))}

    for r in rows_of(queries.secret_spans(spark, str(tmp_path))):
        text = texts[r["doc_id"]] or ""
        found = [(m.start(), k, m.end()) for k, (_, rule, group, least) in enumerate(RULES) for m in re.finditer(rule, text) if len(m[group]) >= least]
        listed = ",".join(f"{RULES[k][0]}:{a}:{b}" for a, k, b in sorted(found))
        assert r["base_sha256"] == _digest(listed)
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == x for _, k, _ in found) for x in range(3)]
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("model")) == listed

    def key(text):
        return text.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    holders = defaultdict(set)
    for doc, text in texts.items():
        for x in (text or "").split("\n"):
            holders[key(x)].add(doc)
    dropped = 0
    for r in rows_of(queries.shared_lines(spark, str(tmp_path))):
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (len(lines), len(lines) - len(kept), _digest("\n".join(kept)))
        dropped += r["n_dropped"]
    assert dropped >= 3

    slots = defaultdict(list)
    for r in rows_of(queries.balanced_shards(spark, str(tmp_path))):
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(raw) + 1, zlib.crc32(raw), "bytes")
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
