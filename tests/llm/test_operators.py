"""Each operator against a plain version on small tables with odd rows. All texts are made up."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from donorscope.llm import (bpe, exact_dedup, language, mixing, near_dedup, toxicity, url_rules,
                            vectors)
from donorscope.llm.sampling import sample_per_label
from donorscope.llm.storage import with_row_id

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ret", "su") for b in ("na", "pel", "ro", "tus", "", "x")]
    base = [" ".join(draw.choices(words, k=60)) for _ in range(6)]
    found = [None, None, "", "  \n", "One", "one", "two words", "Two  Words"]
    for text in base:
        for changes in (0, 0, 1, 1, 2, 4):
            own = text.split()
            for place in draw.sample(range(60), changes):
                own[place] = f"new{draw.random()}"
            found.append(" ".join(own))
    found.append((base[0] + "\n") * 400)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    """Documents with repeated rows and columns whose names the operators use themselves."""
    rows = [(i, text, "xy"[i % 2] if i % 5 else None, "en", 1, "k") for i, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables") / "docs.parquet")
    spark.createDataFrame(rows + rows[-3:], "doc_id long, text string, source string, lang string, size int, key string"
                          ).write.parquet(path)
    return spark.read.parquet(path)


def test_row_ids_do_not_depend_on_file_splits(spark, docs):
    def ids():
        return sorted((r.doc_id, r.row_id) for r in with_row_id(docs.select("doc_id", "text")).collect())

    before, setting = ids(), "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1k")
        assert ids() == before and len({i for _, i in before}) == docs.count()
    finally:
        spark.conf.set(setting, usual)


def test_exact_groups_survive_shared_chunk_ids(docs):
    rows = docs.collect()
    groups = defaultdict(list)
    for row in rows:
        groups[(row.text or "").encode().lower()].append(row.doc_id)
    found = exact_dedup.exact_groups(docs, id_bytes=1).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    for text, ids in groups.items():
        for i in ids:
            assert (by_id[i].keep_id, by_id[i].group_size) == (max(ids), len(ids))
            assert by_id[i].text_sha256 == hashlib.sha256(text).hexdigest()
    assert sum(row.kept for row in found) == len(groups)
    assert exact_dedup.keep_one_of_equal(docs).count() == len(groups)


def test_chunks_join_to_the_text():
    data = random.Random(1).randbytes(100_000) + b"a" * 50_000
    pieces = exact_dedup.chunks(data)
    assert b"".join(pieces) == data and len(pieces) > 20 and max(map(len, pieces)) <= exact_dedup.LONGEST


def test_near_groups_match_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").encode().lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_dedup.near_groups(docs, words=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert sum(r.kept for r in found if r.n_shingles) == len({root[i] for i, s in enumerate(sets) if s})


def test_stages_keep_any_column(spark, tmp_path):
    """Columns with names that the operators use themselves pass through unchanged."""
    names = ["file_name", "row_id", "copies", "copy", "row", "size", "kept", "key", "target"]
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "a"), (2, text.upper(), "a"), (3, text + " more", "b"), (4, None, None), (5, "other text", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", *[f"'{n}' as {n}" for n in names])
    frame.write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    for keep, ids in ((exact_dedup.keep_one_of_equal, {2, 3, 4, 5}), (near_dedup.keep_one_of_similar, {1, 4, 5}),
                      (mixing.repeat_to_target, None)):
        found = keep(table).collect()
        assert all(r[n] == n for r in found for n in names) and keep(table).columns == table.columns
        assert ids is None or {r.doc_id for r in found} == ids


def test_mix_meets_targets(spark, docs):
    found = mixing.mix(docs).collect()
    assert all(r.copies <= mixing.MOST_REPEATS and r.taken == r.size * r.copies for r in found)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix(docs).collect()))
    totals = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    assert targets["a"] == 30 and targets["c"] == 0
    assert targets["b"] == pytest.approx(1480 * 2 / 3) and targets[None] == pytest.approx(1480 / 3)


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://NET", "http://a.net/x?y", "http://example.net/en/1", "x://www.example.net/en/",
            "http://example.net/de/", "http://myexample.net/en/", "http://example.com/de/#f", "http://example.com/",
            "http://a.org/fr/z", "http://org/fr", "http://example-x.com/de/"] * 2
    pages = spark.createDataFrame([(i, u, "?") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, host string, path string")
    for row in url_rules.judge_urls(pages, rules).collect():
        url = urls[row.page_id] or ""
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", url).groups(default="")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.PAGE_RULES
                if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best[1], best[2])


def test_bpe_matches_the_public_library(docs, texts, spark):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(bpe.default_file())
    odd = ["it's DON'T", "ΟΔΥΣΣΕΥΣ İ", "a\x1cb", "<|endoftext|>x<|EndOfText|>", "e\u0301 漢字 12½", "!!!!!***", "a" * 999]
    automaton = bpe.read_vocabulary(bpe.default_file())
    for text in [*odd, *[t or "" for t in texts]]:
        ids = reference.encode(text, add_special_tokens=False).ids
        own = automaton.encode(text)
        assert np.frombuffer(own, "<u4").tolist() == ids
        assert automaton.decode(own) == reference.decode(ids, skip_special_tokens=False)
    row = bpe.tokenize(docs).where("doc_id = 4").first()
    assert row.tokens == reference.encode("One", add_special_tokens=False).ids


def test_token_ids_of_many_texts_take_few_bytes():
    automaton = bpe.read_vocabulary(bpe.default_file())
    texts = pa.array(["several plain words of a long text " * 2_000, None, ""] * 20)
    automaton.encode_all(texts)
    tracemalloc.start()
    found = automaton.encode_all(texts)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 5 * len(found.flatten())
    assert found[0] == found[57] and len(found[0]) >= 14_000 and found[1].as_py() == found[2].as_py() == []


def test_language_on_held_out_documents(spark, sf01, docs):
    found = language.document_languages(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, rejected = found.where("held_out").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.95 and rejected < 0.02
    tools = language.compressors((("en", b"some text"),))
    assert language.guess(None, tools)[0] == language.guess("12 !", tools)[0] == language.guess("½ ² Ⅷ", tools)[0] == "und"


def test_samples_are_cut_in_each_task(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 10 = 0, 1, if(id % 7 = 0, null, 0)) as label")
    found = sample_per_label(rows, 1500)
    first = [r.doc_id for r in rows.where("label = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(1500).collect()]
    got = found.collect()
    assert {r.doc_id for r in got if r.label == 0} == set(first) and sum(r.label for r in got) == 500
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_toxicity_finds_the_sentence(spark):
    draw = random.Random(3)
    clean = [". ".join(" ".join(draw.choices("sun rain wind snow hail fog".split(), k=5)) for _ in range(6))
             for _ in range(300)]
    toxic = [text.replace("sun", "vile", 1) if "sun" in text else text + " vile" for text in clean[:100]]
    bias, weights = toxicity.fit(clean + toxic, [0] * 300 + [1] * 100)
    scores = toxicity.WordScores(weights)
    score, offending = toxicity.score_text("fog rain. A vile wind. Snow", bias, scores)
    assert score > toxicity.TOXIC and [o["sentence"] for o in offending] == [1]
    assert toxicity.score_text("fog rain. Snow", bias, scores)[0] < 0.3
    assert 0 <= toxicity.score_text(None, bias, scores)[0] < 0.3


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(0)
    values = draw.normal(size=(1500, 16)).astype(np.float32)
    values[700:760] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<float>")
    found = defaultdict(dict)
    for r in vectors.nearest(frame, frame.where("vec_id % 100 = 0")).collect():
        found[r.query_id][r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 1500, 100))
    hits, exact = 0, values.astype(float) @ values.astype(float).T
    for query, got in found.items():
        exact[query, query] = -np.inf
        best = np.lexsort((np.arange(1500), -exact[query]))[:20]
        hits += len({i for i, _ in got.values()} & set(best.tolist()))
        assert all(score == pytest.approx(exact[query, i]) for i, score in got.values())
    assert hits >= 0.95 * 20 * len(found)
    assert [found[0][r][0] for r in range(1, 21)] == list(range(700, 720))


@pytest.mark.parametrize("spread", [0.0, 0.2, 0.5, 1.0])
def test_neighbours_of_vectors_of_any_length(spread):
    """Random directions, whose nearest neighbours are the hardest to find."""
    draw = np.random.default_rng(3)
    values = draw.normal(size=(6000, 64))
    values *= np.abs(1 + spread * draw.normal(size=(6000, 1))) / np.linalg.norm(values, axis=1, keepdims=True)
    values = values.astype(np.float32)
    asked, hits = values[:600], 0
    for query, found in zip(asked, vectors.search_graph(values, vectors.build_graph(values), asked)):
        near = values @ query
        found = found[found >= 0]
        hits += len({*found[np.argsort(-near[found])][:20].tolist()} & {*np.argsort(-near)[:20].tolist()})
    assert hits >= 0.95 * 20 * len(asked)
