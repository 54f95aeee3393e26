"""The text operators against plain versions, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from areatrends.llm import credentials, lines, mixing, packing, personal, quality, repeats, simhash, tokens
from areatrends.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break ▁mark▁ x",
    "a  b\n\nc\x1cd  <|endoftext|> </s> e",
    "Ünï cödé 😀 " * 40,
    "x" * 5000,
    "same words again " * 200,
]


def frame(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Random texts with copies, near copies and shared passages."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(300)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, texts = words(70), []
    for i in range(60):
        own = words(rng.randint(1, 160))
        if i % 3 == 0:
            own[5:5] = passage[rng.randint(0, 15) :]
        texts.append(" ".join(own))
    near = texts[7].split() * 3
    texts += [texts[9], texts[9], " ".join(near), " ".join(near[:-1] + ["other"]), " ".join(near + ["more"])]
    return texts + ODD_TEXTS


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(name, corpus, monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_CHARS", 500)
    monkeypatch.setattr(tokens.safe_parts, "__defaults__", (20,))
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        expected = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in corpus]
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in corpus]
    with open(path, "rb") as f:
        found = tokens._counts(pa.array(corpus), os.path.splitext(name)[1], f.read())
    assert found.to_pylist() == expected


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    component = list(range(len(prints)))
    for i, f in enumerate(prints):
        for j in range(i):
            if (f ^ prints[j]).bit_count() <= 2:
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    return component


def test_near_duplicates_equal_comparing_all_pairs(spark, corpus):
    prints = [plain_fingerprint(t) for t in corpus]
    expected = plain_components(prints)
    rows = simhash.near_duplicates(frame(spark, corpus)).collect()
    assert {r["doc_id"]: (r["f"] & (2**64 - 1), r["component_id"]) for r in rows} == {
        i: (f, c) for i, (f, c) in enumerate(zip(prints, expected))
    }
    kept = simhash.drop_near_duplicates(frame(spark, corpus)).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == sorted(set(expected))


def test_a_component_has_its_smallest_id_whatever_the_order_of_fingerprints(spark):
    texts = [" ".join(f"w{i}" for i in range(500)), " ".join(f"w{i}" for i in range(501))]
    prints = [plain_fingerprint(t) for t in texts]
    assert prints[0] != prints[1] and plain_components(prints) == [0, 0]
    for ordered in (texts, texts[::-1]):
        rows = simhash.near_duplicates(frame(spark, ordered)).collect()
        assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(0, 0), (1, 0)]
        assert [r[0] for r in simhash.drop_near_duplicates(frame(spark, ordered)).select("doc_id").collect()] == [0]


def test_components_name_every_linked_node_once(spark):
    links = spark.createDataFrame([(3, 2), (2, 5), (7, 9), (9, 7), (4, 4)], "a long, b long")
    rows = connected_components(links).collect()
    assert sorted(map(tuple, rows)) == [(2, 2), (3, 2), (5, 2), (7, 7), (9, 7)]


@pytest.mark.parametrize("crowded", [0, 3, 256])
def test_crowded_halves_give_the_same_components(spark, crowded):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(25)}
    prints = sorted(prints | {0, 1, 2**63, 2**64 - 1})
    signed = [(f - 2**64 if f >= 2**63 else f,) for f in prints]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "f long"), crowded).collect()
    component = list(range(len(prints)))
    place = {f[0]: i for i, f in enumerate(signed)}
    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 2
        x, y = component[place[a]], component[place[b]]
        component = [min(x, y) if c in (x, y) else c for c in component]
    assert component == plain_components(prints)


def plain_targets(sizes, weights, share):
    targets, free = {}, dict(weights)
    left = share * sum(sizes.values())
    while free:
        level = left / sum(free.values())
        full = [s for s in free if free[s] * level > 2 * sizes[s]]
        if not full:
            return targets | {s: w * level for s, w in free.items()}
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


def test_sources_meet_their_targets(spark, corpus):
    docs = frame(spark, corpus, ("b", "a", "é", None, "b", "b"))
    rows = mixing.mix_counts(docs, (5, 2, 1), 1.5).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(corpus[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
    expected = plain_targets(sizes, {"a": 5, "b": 2, "é": 1, None: 5}, 1.5)
    taken = Counter()
    for r in rows:
        assert r["target"] == pytest.approx(expected[source[r["doc_id"]]])
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        taken[source[r["doc_id"]]] += r["taken"]
    for s, target in expected.items():
        assert abs(taken[s] - target) <= 2
    assert sorted(rows) == sorted(mixing.mix_counts(docs, (5, 2, 1), 1.5).collect())
    mixed = mixing.mix_documents(docs, (5, 2, 1), 1.5)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        assert corpus[r["doc_id"]].startswith(r["text"])
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert words == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})


def test_lines_common_on_their_site_go(spark):
    texts = [f"menu\n own {i}\n\n menu \nrare{i % 4}" for i in range(12)] + [None, "menu", ""]
    docs = frame(spark, texts, ("site",)).unionByName(frame(spark, ["menu\nx"], ("other",)))
    cleaned = lines.drop_boilerplate(docs, max_page_share=0.5)
    assert cleaned.columns == docs.columns
    found = sorted((r["source"], r["doc_id"], r["text"]) for r in cleaned.where("text is not null").collect())
    expected = [("site", i, f" own {i}\n\nrare{i % 4}") for i in range(12)]
    assert found == [("other", 0, "menu\nx"), *expected, ("site", 13, ""), ("site", 14, "")]


def test_default_share_parts_boilerplate_from_ordinary_lines(spark):
    texts = [f"own {i}" + "\nmenu" * (i < 18) + "\ncopied" * (i < 10) for i in range(200)]
    cleaned = lines.drop_boilerplate(frame(spark, texts, ("site",)))
    left = Counter(x for r in cleaned.collect() for x in r["text"].split("\n")[1:])
    assert left == {"copied": 10}


def test_passages_of_earlier_documents_go(spark, corpus):
    words = [WORD.findall(t or "") for t in corpus]
    first = {}
    for i, own in enumerate(words):
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    rows = {r["doc_id"]: r for r in repeats.drop_repeated_passages(frame(spark, corpus)).collect()}
    total = 0
    for i, own in enumerate(words):
        gone = {
            j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(k, k + 50)
        }
        total += len(gone)
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["text"]) == (len(own), len(gone), kept)
    assert total > 500


def test_quality_measures_equal_plain_counts(spark, corpus):
    texts = corpus + ["a b c a b c a b", "x # * x\nx # * x\n\n y |&<>$% y", "a\na\n \n \na"]
    for r in quality.measure(frame(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        with_word = [x for x in text.split("\n") if WORD.search(x)]
        assert r["m"].asDict() == {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(with_word),
            "n_dup_lines": len(with_word) - len(set(with_word)),
            "n_repeat_words": len({i + j for i, w in enumerate(windows) if w in often for j in range(3)}),
        }


def test_binomial_bound_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (7, 900)]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality.binomial_cdf(F.col("k"), F.col("n"), 0.02).alias("p")
    )
    for k, n, p in rows.collect():
        assert p == pytest.approx(sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)))


def test_cutoffs_reject_bad_and_spare_good_documents(spark):
    rng = random.Random(5)

    def text(symbols):
        return " ".join(rng.choice("abcdefgh") * rng.randint(3, 7) + ("#" if rng.random() < symbols else "") for _ in range(60))

    texts = [text(0.9 if i % 5 == 0 else 0.02) for i in range(6000)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame(
        [(i, int(i % 5 != 0)) for i in range(6000)] + [(None, 1), (1, None)], "doc_id long, quality int"
    )
    kept = {r[0] for r in quality.filter_by_quality(docs, labels).select("doc_id").collect()}
    assert sum(i in kept for i in range(0, 6000, 5)) < 60
    assert sum(i not in kept for i in range(6000) if i % 5) <= 48
    # Too few labels: only the floors hold.
    few = quality.filter_by_quality(docs, labels.limit(50))
    assert few.count() == docs.count()


def test_a_few_hundred_labels_per_stratum_give_cutoffs(spark):
    # The junk among these texts is made up for the test.
    rng = random.Random(8)
    junk = {"en": "w{} #|%", "de": "w{}", "fr": "w{}" + "x" * 30, None: "w{} $$", "es": "w{} ##"}
    rows, good = [], {"en": 450, "de": 450, "fr": 450, None: 450, "es": 300}
    for lang, n in good.items():
        for i in range(n + 60):
            words = [f"word{rng.randrange(10**6)}" for _ in range(60)]
            if i >= n:
                words = [junk[lang].format(w) for w in words]
                if lang == "de":
                    words[::6] = ["\nagain and\n"] * 10
            rows.append((len(rows), " ".join(words), lang, "a", int(i < n)))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", F.col("n_chars").alias("quality"))
    kept = Counter((r["lang"], r["n_chars"]) for r in quality.filter_by_quality(docs, labels).collect())
    # Five strata need 459 labels each; four need 437.
    assert kept == {(k, v): n for k, g in good.items() for v, n in ((1, g), (0, 60))}
    kept = Counter(
        (r["lang"], r["n_chars"])
        for r in quality.filter_by_quality(docs, labels.where(f"doc_id < {4 * 510}")).collect()
    )
    assert kept == {**{(k, 1): n for k, n in good.items()}, ("es", 0): 60}


def test_secrets_equal_plain_expressions():
    # All credentials here are made up for the test.
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    import zlib

    n, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        check = credentials.BASE62[d] + check
    text = (
        f'İ Password: "abcdefghijkl" token=short apiKey = {"x" * 12}; secretsecret:{"y" * 13} '
        f"AKIA{'Q' * 16} AKIAQ {'ab12' * 5} ghp_{body}{check} ghp_{body}aaaaaa npm_{body}{check} "
        "-----BEGIN RSA PRIVATE KEY----- toKen=abcdefghijklmnop"
    )
    expected = [("assign", *m.span()) for m in credentials.ASSIGN.finditer(text) if len(m[2]) >= 12]
    expected += [("access", *m.span()) for m in credentials.ACCESS.finditer(text) if len(m[0]) >= 18]
    expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    found = credentials.secret_spans(text)
    assert sorted(s for s in found if s[0] in credentials.KINDS[:3]) == sorted(expected)
    assert [s[0] for s in found if s[0] in credentials.KINDS[3:]] == ["code_host", "registry", "private_key"]
    assert credentials.secret_spans(None) == []


def test_packed_pieces_restore_every_document(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(frame(spark, corpus).repartition(3), path).collect()
    documents, sequences = {}, {}
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and r["length"] > 0
        documents.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["tier"]))
    for i, text in enumerate(corpus):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        joined = b"".join(part for _, part in sorted(documents[i]))
        assert joined == b"".join(t.to_bytes(4, "little") for t in ids)
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, n, _ in sorted(parts):
            assert offset == end
            end += n
        padding += parts[0][2] - end
    assert padding < 3 * 1024


def test_empty_tables_and_extra_columns(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = {"size": "1", "plan": "2", "limits": "3", "measures": "4", "starts": "5", "site": "6", "f": "7", "stratum": "8"}
    docs = frame(spark, corpus[-20:]).withColumns({k: F.lit(v) for k, v in extra.items()})
    labels = spark.createDataFrame([], "doc_id long, quality int")
    steps = [
        lambda d: quality.filter_by_quality(d, labels),
        lines.drop_boilerplate,
        simhash.drop_near_duplicates,
        lambda d: mixing.mix_documents(d, (5, 2, 1), 1.5),
    ]
    for step in steps:
        for table in (docs, docs.limit(0)):
            found = step(table)
            assert found.columns == docs.columns
            rows = found.collect()
            assert all(r[k] == v for r in rows for k, v in extra.items())
            assert bool(rows) == (table is docs)
    none = docs.limit(0)
    assert repeats.drop_repeated_passages(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert none.select(credentials.find_secrets(F.col("text"))).count() == 0


def test_copies_of_a_text_are_no_further_evidence(spark):
    words = " ".join(f"w{i}" for i in range(60))
    junk = " ".join(f"w{i} #|%" for i in range(60))
    rows = [(i, words if i < 450 else junk, "en", "a", int(i < 450)) for i in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", F.col("n_chars").alias("quality"))
    assert quality.choose_cutoffs(quality.measure(docs), labels).count() == 0
    own = docs.withColumn("text", F.concat("text", F.lit(" "), "doc_id"))
    assert quality.choose_cutoffs(quality.measure(own), labels).count() == 1


def test_cutoffs_equal_a_plain_choice(spark):
    rng = random.Random(3)
    rows, scored = [], {}
    for lang in ("en", "de"):
        for i in range(900):
            good = rng.random() < 0.8
            symbols = rng.choice([0, 0, 1, 2]) if good and rng.random() < 0.997 else rng.randint(3, 40)
            text = " ".join(f"{lang}{i}x{j}" + "#" * (j < symbols) for j in range(60))
            rows.append((len(rows), text, lang, "a", int(good)))
            longest = 10 * sum(map(len, text.split())) / (60 * quality.MEAN_WORD_LENGTH)
            scored.setdefault(lang, []).append((int(max(10 * symbols / 6, longest)), good))
    docs = spark.createDataFrame(rows, SCHEMA)
    chosen = quality.choose_cutoffs(quality.measure(docs), docs.select("doc_id", F.col("n_chars").alias("quality")))

    def plain(found):
        n, best = sum(good for _, good in found), None
        for cutoff in sorted({s for s, _ in found}, reverse=True):
            out = sum(good for s, good in found if s >= cutoff)
            bad = sum(not good for s, good in found if s >= cutoff)
            if sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(out + 1)) > 0.05 / 2:
                break
            if bad and (best is None or bad > best[0]):
                best = (bad, cutoff)
        return best and best[1]

    assert {r.stratum: r.cutoff for r in chosen.collect()} == {k: plain(v) for k, v in scored.items() if plain(v)}


def test_long_runs_of_white_space_and_digits(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as fh:
        encoder = packing.byte_bpe(fh.read())
    for before, run, after in itertools.product(("", "a", " x"), (" " * 5000, "\n \u3000" * 3000), ("", "b", "<|endoftext|>", "!")):
        text = before + run + after + run
        assert packing.encode(encoder, text).tolist() == library.encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(frame(spark, [" " * 2_000_000 + "end"]), path).collect()
    assert sum(r.length for r in rows) == rows[0].doc_tokens > 2_000_000
    assert personal.rule_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
