"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows.

All texts, addresses, numbers and tokens here are made up for the tests.
"""

import collections
import functools
import hashlib
import itertools
import math
import os
import random
import re
import timeit
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from supplyrisk.llm import (
    corpus,
    elias_fano,
    mixing,
    near_duplicates,
    ngram_model,
    personal_data,
    piece_codec,
    repeated_passages,
    robust_outliers,
    sharding,
    token_store,
    vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, id string, n string, key string"


def words(n, seed, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, copies, near copies, a shared passage, junk, and null, empty, tiny and long texts."""
    out = [" ".join(words(120 + i, i)) for i in range(60)]
    out += [out[0], out[0], out[1].upper(), None, "", " \n\t", "One", "one", "a b c d", "é ß 😀 ▁ x"]
    changed = out[2].split()
    changed[7] = "changed"
    out += [" ".join(changed), "x" * 3000, "ab " * 4000, "\n".join(["same line here"] * 60)]
    passage = " ".join(words(150, 999))
    return out + [f"{' '.join(words(60, 500 + i))} {passage} {' '.join(words(40, 700 + i))}" for i in range(5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "src0", "s1"][i % 2 + 1 if i % 7 else 0], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_text_counts_and_base_rules(docs, texts):
    got = by_id(robust_outliers.judge_texts(docs, min_rows=10))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        uses = collections.Counter(zip(found, found[1:], found[2:], strict=False))
        covered = {k + j for k in range(len(found) - 2) if uses[tuple(found[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))
        assert not (row.base_failed and row.kept)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rows = [(i, " ".join(words(200, i)), "en", "s") for i in range(150)]
    rows += [(1000 + i, " ".join(w + "$$$" for w in words(200, i)), "en", "s") for i in range(15)]
    got = by_id(robust_outliers.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(r.kept == (i < 1000) for i, r in got.items())


def test_personal_data(spark):
    token = hashlib.sha1(b"invented").hexdigest()
    texts = [
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1", f'😀 token = "{token}" +1 (222) 333-4444', "4111 1111 1111 1111 or 4111 1111 1111 1112",
        None, "", "a" * 60_000 + "@", "1" * 50_000,
    ] + [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and chapter{i % 90 + 10}' for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(personal_data.report_spans(frame))
    assert [got[0].n_email, got[0].n_ip, got[1].n_phone, got[2].n_card] == [2, 2, 1, 1]
    assert got[2].spans == "card:0:19" and got[3].spans == got[4].spans == got[6].spans == ""
    assert got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[1].spans == "identifier:11:51,phone:53:70"
    assert personal_data.redact(frame).where("doc_id = 1").first().text == '😀 token = "<IDENTIFIER>" <PHONE>'
    assert personal_data.redact(frame).where("doc_id = 3").first().text is None


def test_rare_languages_are_judged_and_repeated_rows_stay(spark):
    rows = [(i, " ".join(words(200, i)), "en", f"s{i % 2}") for i in range(300)]
    rows += [(1000 + i, " ".join(words(200, 1000 + i)), "eo", "s") for i in range(4)]
    rows += [(2000, " ".join(w + "$$$" for w in words(200, 1)), "eo", "s"), rows[0], rows[0]]
    got = robust_outliers.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert collections.Counter((r.doc_id, r.kept) for r in got) == collections.Counter((i, i != 2000) for i, *_ in rows)


def test_fixed_spans_against_a_search_by_position(spark):
    """Random strings of the characters that the patterns are made of."""
    rng = random.Random(8)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(400))) for alphabet in ("ab@..-1", "12..3", "+0123456789 -(", "4 1a@.+😀0") for _ in range(60)]
    texts += ["x@y.z 1.2.3.4 +1 222 333 4444 4111111111111111 " * 30, None, ""]

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    got = by_id(personal_data.report_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (name, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if ok(m[0]))
        listed = ",".join(f"{[*kinds][k]}:{a}:{b}" for a, k, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text


def test_many_spans_in_a_long_text_are_replaced(spark):
    """Invented addresses; the other columns bear names that are in use inside."""
    text = "".join(f"é{'-' * (i % 700)} a{i}@b.cd " for i in range(3000))
    docs = spark.createDataFrame([(1, text, "a", "b", "c")], "doc_id long, text string, spans string, row string, found_email string")
    got = personal_data.redact(docs).first()
    assert (got.spans, got.row, got.found_email) == ("a", "b", "c")
    assert got.text == re.sub(r"a[0-9]+@b\.cd", "<EMAIL>", text)


def test_long_identifiers_are_found(spark):
    keys = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(40)]  # made up for the test
    texts = [f'token = "{k}" and chapter{i % 90 + 10}' for i, k in enumerate(keys)] + [f'secret: {"".join(keys[:8])}']
    got = by_id(personal_data.report_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert all(got[i].spans == "identifier:9:137" for i in range(40)) and got[40].spans == "identifier:8:1032"


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (5, 3), (2000, 100), (1500, 2**40)])
def test_elias_fano_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top, n))
    read = elias_fano.Sequence(elias_fano.encode(values))
    assert (read.all() == values).all() and all(read.select(i) == values[i] for i in range(0, n, 97))


def test_words_are_split_alike_and_fast():
    text = "".join(random.Random(3).choices("aé ß\t\n\x0b\x0c\r\x1c\x85\xa0\u2003", k=1_000_000))
    assert corpus.split_words(text) == WORD.findall(text)
    text = "schöne grüne Wörter\n" * 100_000
    split = min(timeit.repeat(lambda: corpus.split_words(text), number=1, repeat=5))
    assert split < min(timeit.repeat(lambda: text.translate({9: 32, 10: 32}), number=1, repeat=5))


def test_stored_tokens_equal_the_tokenizer(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    got = by_id(token_store.document_spans(token_store.write_tokens(docs, file)))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_passages_are_compared_in_blocks():
    rng = np.random.default_rng(3)
    shared = rng.integers(97, 123, 900, dtype=np.uint8).tobytes()
    cores, rows, passages = [], 0, 0
    for before in (37, 250):
        text = rng.integers(97, 123, before, dtype=np.uint8).tobytes() + shared
        parser = repeated_passages.Parser()
        first, last, trigger, *_ = parser.phrases(text)
        phrase, low, high, core, key = parser.blocks(text, first, last, trigger)
        starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high, strict=True)])
        assert sorted(starts) == list(range(len(text) - repeated_passages.LENGTH + 1))
        cores.append({int(at) - before: int(k) for a, b, k in zip(low, high, key, strict=True) for at in range(a, b + 1) if at >= before})
        rows, passages = rows + len(low), passages + len(starts)
    assert cores[0] == cores[1]  # equal passages meet, whatever stands before them
    assert 8 * rows < passages


def test_repeated_passages_against_every_position(docs, texts):
    data, uses = [(t or "").encode() for t in texts], collections.Counter()
    for text in data:
        uses.update(text[i : i + 400] for i in range(len(text) - 399))
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if uses[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        assert (got[i].n_removed, got[i].kept_text, got[i].n_spans) == (sum(gone), kept, len(re.findall(b"\1+", gone)))


def test_language_model_scores(docs, texts):
    tokens = [[*WORD.findall((t or "").translate(LOWER)), None] for t in texts]
    learned = collections.Counter(w for i, t in enumerate(tokens) if not ngram_model.is_held_out(i) for w in t)
    total, distinct = sum(learned.values()), len(learned)
    got = by_id(ngram_model.score_documents(docs))
    for i, text in enumerate(tokens):
        base = sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(w in learned for w in text), total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].held_out == ngram_model.is_held_out(i)


def test_context_predicts_held_out_text(spark):
    chain = {k: f"v{(7 * k + 3) % 50}" for k in range(50)}  # each word settles the next
    rows = []
    for i in range(200):
        k, text = i % 50, []
        for _ in range(60):
            text.append(f"v{k}")
            k = int(chain[k][1:])
        rows.append((i, " ".join(text)))
    held = [r for r in ngram_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.held_out]
    assert sum(r.score for r in held) > 0.2 * sum(r.base_score for r in held)


def test_words_with_many_tokens_are_divided_without_changing_scores(spark, monkeypatch):
    """One word makes up a third of all tokens, so that its tokens are dealt to dozens of groups."""
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choice(["the", f"w{rng.randrange(30)}", f"x{rng.randrange(900)}"]) for _ in range(90))) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    monkeypatch.setattr(ngram_model, "HELD", 40)
    whole = by_id(ngram_model.score_documents(docs))
    monkeypatch.setattr(ngram_model, "GROUP_TOKENS", 100)
    for i, row in by_id(ngram_model.score_documents(docs)).items():
        assert (row.n_known, row.score, row.base_score) == (whole[i].n_known, pytest.approx(whole[i].score), pytest.approx(whole[i].base_score))


@pytest.mark.parametrize("held", [0, 300, 1 << 21])
def test_sequences_of_any_words_count_in_scores(spark, monkeypatch, held):
    """9,000 different words in pairs and triples, wherever the terms of their sequences are kept."""
    monkeypatch.setattr(ngram_model, "HELD", held)
    rng = random.Random(1)
    phrases = [[f"p{3 * i + k}" for k in range(3)] for i in range(3000)]
    texts = [[w for _ in range(40) for w in rng.choice(phrases)] for _ in range(300)]
    tokens = [[*t, None] for t in texts]
    uses = collections.Counter(
        tuple(t[k : k + n]) for i, t in enumerate(tokens) if not ngram_model.is_held_out(i) for n in (1, 2, 3) for k in range(len(t) - n + 1)
    )
    total, distinct = (f(c for s, c in uses.items() if len(s) == 1) for f in (sum, lambda x: len([*x])))
    after = collections.defaultdict(list)
    for s, c in uses.items():
        if len(s) > 1 and c > 1:
            after[s[:-1]].append(s[-1])

    def chance(context, word):
        if not context:
            return (uses[(word,)] + 0.1) / (total + 0.1 * (distinct + 1))
        if uses[(*context, word)] > 1:
            return (uses[(*context, word)] - 0.5) / uses[context]
        return weight(context) * chance(context[1:], word)

    @functools.cache
    def weight(context):
        left = 1 - sum(chance(context, w) for w in after[context])
        return max(left, 1e-6) / max(1 - sum(chance(context[1:], w) for w in after[context]), 1e-6)

    got = by_id(ngram_model.score_documents(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")))
    for i, t in enumerate(tokens):
        assert got[i].score == pytest.approx(sum(math.log10(chance(tuple(t[max(0, k - 2) : k]), w)) for k, w in enumerate(t)))


def test_near_duplicates_against_all_pairs(docs, texts):
    sets = []
    for text in texts:
        found = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    lowest = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if all(lowest[x] == x for x in lowest):
            break
    got = by_id(near_duplicates.near_duplicate_components(docs))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(sets))] == [(len(s), x) for s, x in zip(sets, lowest, strict=True)]


@pytest.mark.parametrize("members", [1 << 10, 40])
def test_large_groups_of_near_copies_are_not_expanded_into_pairs(spark, monkeypatch, members):
    base, rng, n = words(200, 5, 100_000), random.Random(8), 160
    texts = []
    for i in range(n):  # most pairs are a little less similar than linked ones
        text = list(base)
        for at in rng.sample(range(200), rng.choice([3, 5, 6, 7])):
            text[at] = f"new{i}at{at}"
        texts.append(" ".join(text))
    sets = [{tuple(w[k : k + 5]) for k in range(196)} for w in map(str.split, texts)]
    lowest = list(range(n))
    for _ in range(n):
        before = list(lowest)
        for a, b in itertools.combinations(range(n), 2):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            break
    pairs, compare = [], near_duplicates.similar_pairs

    def counted(rows, *more):
        pairs.append(rows.count())
        return compare(rows, *more)

    monkeypatch.setattr(near_duplicates, "similar_pairs", counted)
    monkeypatch.setattr(near_duplicates, "MEMBERS", members, raising=False)
    got = by_id(near_duplicates.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].component_id for i in range(n)] == lowest
    assert sum(pairs) < 20 * n


def test_budgets_pass_shortages_to_siblings_first(spark):
    supply = [("a", "en", "s1", 100), ("a", "en", "s2", 1000), ("a", "de", "s1", 1000), ("b", "en", "s1", 2000)]
    frame = spark.createDataFrame(supply, "domain string, lang string, source string, tokens long")
    got = {(r.domain, r.lang, r.source): r.given for r in mixing.leaf_budgets(frame, 1000 / 4100, 1, {"domain": {}}).collect()}
    # Domain a: 500, its languages 250 each; s1 has 100 of its 125, so s2 gets 150.
    assert got == pytest.approx({("a", "en", "s1"): 100, ("a", "en", "s2"): 150, ("a", "de", "s1"): 250, ("b", "en", "s1"): 500})


def test_sources_meet_their_budgets_within_a_document(spark):
    rng = random.Random(6)
    sizes = {s: [rng.choice([5, 20, 60, 900]) for _ in range(120)] for s in ("a", "b", "c", "d")}
    rows = [(i, "w " * n, "en", s) for s, of in sizes.items() for i, n in enumerate(of)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("mix_tokens", F.lit("own"))
    mixed = mixing.mix_documents(docs, weights={"source": {"d": 2.0}}, share=0.5)
    assert mixed.columns == [*docs.columns, "mix_domain", "mix_epoch"] and {r.mix_tokens for r in mixed.collect()} == {"own"}
    total = sum(map(sum, sizes.values())) * 0.5
    held = collections.Counter()
    for r in mixed.collect():
        held[r.source] += len(r.text.split())
    assert all(abs(held[s] - total * (0.4 if s == "d" else 0.2)) <= 900 for s in sizes) and abs(sum(held.values()) - total) <= 450


def test_mixture_holds_its_share_and_is_repeatable(docs):
    first, second = (sorted((r.doc_id, r.mix_epoch, r.mix_tokens) for r in mixing.mix_documents(docs).collect()) for _ in range(2))
    tokens = docs.selectExpr("sum(regexp_count(text, r'[^\\x20\\x09-\\x0D]+'))").first()[0]
    assert first == second and 0 < sum(t for *_, t in first) <= 1.3 * mixing.SHARE * tokens


def test_pieces_decode_to_the_text(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_codec.decode_documents(piece_codec.encode_documents(docs, model), model)
    assert {r.doc_id: r.decoded for r in coded.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_have_the_best_total_score():
    codec = piece_codec.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = {codec.texts[i].decode(errors="replace"): s for i, s in enumerate(codec.scores) if s > -np.inf}
    for word in [" international", " abcabc", " Zq9"]:
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[k] + scores.get(word[k:end], -1e9) for k in range(end)))
        assert sum(codec.scores[i] for i in codec.encode([word[1:]])[0]) == pytest.approx(best[-1])


def test_shards_are_even_and_keep_groups(docs, texts):
    got = by_id(sharding.shard_documents(docs, shards=4))
    slots, groups = collections.defaultdict(list), collections.defaultdict(set)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[got[i].shard].append(got[i].slot)
        groups[data].add(got[i].shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(g) == 1 for g in groups.values())


def test_a_large_group_leaves_the_other_shards_even(spark):
    rows = [(i, "same text " * 20) for i in range(500)] + [(500 + i, f"{i:05} " + "x" * 194) for i in range(1000)]
    loads = collections.Counter()
    for r in sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        loads[r.shard] += r.size
    *others, largest = sorted(loads.values())
    assert len(loads) == 16 and largest < 1.02 * 500 * 201 and others[-1] < 1.5 * others[0]


def test_even_cuts_against_all_cuts():
    rng = random.Random(4)
    for shards in (1, 2, 3, 4):
        for _ in range(30):
            sizes = [rng.choice([1, 5, 9, 60]) for _ in range(9)]
            loads = lambda cuts: [sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, 9])]
            every = [loads(c) for c in itertools.combinations(range(1, 9), shards - 1)]
            capacity = min(map(max, every))
            got = loads(sharding.even_cuts(sizes, capacity, shards))
            assert max(got) == capacity and sum(x * x for x in got) == min(sum(x * x for x in e) for e in every if max(e) == capacity)


def test_smallest_capacity_against_all_cuts(spark):
    rng = random.Random(3)
    for shards in (1, 3, 5):
        sizes = [rng.randrange(1, 50) for _ in range(12)]

        def needed(limit):
            used, load = 1, 0
            for s in sizes:
                used, load = (used, load + s) if load + s <= limit else (used + 1, s)
            return used

        least = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)
        frame = spark.createDataFrame([(sizes,)], "sizes array<long>")
        assert frame.select(F.expr(sharding.smallest_capacity("sizes", shards))).first()[0] == least


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 16)).tolist()
    vectors[7], vectors[8], vectors[9], vectors[10] = None, [0.0] * 16, [float("nan")] * 16, [None] * 16
    vectors[100:110] = [vectors[50]] * 10  # ties
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, rank string")
    got, hits, n = collections.defaultdict(list), 0, 0
    for r in vector_search.nearest_vectors(frame).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    good = [i for i in range(600) if i not in (7, 8, 9, 10)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in good}
    for q in range(0, 600, 50):
        best = sorted((i for i in good if i != q), key=lambda i: (-round(float(unit[i] @ unit[q]), 12), i))[:5]
        hits, n = hits + len({*best} & {*got[q]}), n + 5
    assert got[50] == [100, 101, 102, 103, 104] and hits >= 0.9 * n


def test_rows_without_or_with_repeated_ids_stay_apart(spark):
    texts = [" ".join(words(200, i)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[2]), (4, texts[3]), (4, "too short"), (6, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    ordinary = corpus_pipeline.keep_ordinary_texts(spark, docs, "")
    got = lambda frame: collections.Counter((r.doc_id, r.text) for r in frame.collect())
    assert got(ordinary) == collections.Counter(r for r in rows if r[1] != "too short")
    assert got(corpus_pipeline.keep_one_of_each_group(spark, ordinary, "")) == collections.Counter(
        [(None, texts[0]), (None, texts[1]), (3, texts[2]), (4, texts[3]), (6, texts[4])]
    )


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (
        robust_outliers.judge_texts(none), personal_data.report_spans(none), repeated_passages.remove_repeated_passages(none),
        ngram_model.score_documents(none), near_duplicates.near_duplicate_components(none), mixing.mix_documents(none), sharding.shard_documents(none),
    ):
        assert result.count() == 0
