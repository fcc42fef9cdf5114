"""Language, tokens, benchmark passages, personal data, likelihood, archives and the pipeline."""

import base64
import gzip
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from casewatch.llm import bpe, decontamination, language_id, ngram_model, queries, surrogates, web_archive
from tests.conftest import data_dir
from tests.llm.conftest import STORY, TEXTS


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, data_dir("sf0.01")).join(docs, "doc_id")
    right = rows.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_texts_without_letters_or_lessons(docs):
    for profiles, other in ((language_id.fit_profiles(docs), "en"), ({}, None)):
        rows = docs.select("doc_id", language_id.predict_language(F.col("text"), profiles).alias("p")).collect()
        assert {r.doc_id: r.p.language for r in rows} == {
            i: other if any(c.isalpha() for c in t or "") else "und" for i, t in TEXTS}


def test_tokens_of_whole_texts(docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rows = docs.select("text", bpe.encode_text(F.col("text"), tokenizer_file).alias("ids")).select(
        "*", bpe.decode_ids(F.col("ids"), tokenizer_file).alias("decoded")).collect()
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab '\n\t\x1c\x85　é漢!1s<|endoftext|>") | st.characters(codec="utf-8"), max_size=60),
       st.lists(st.integers(0, 60), max_size=8))
def test_any_cuts_give_the_same_tokens(encoder, text, cuts):
    library, chunks = encoder
    places = [len(text[:c].encode()) for c in sorted(set(cuts)) if 0 < c < len(text)]
    assert chunks.encode(text.encode(), places).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    return library, bpe.ChunkEncoder(lambda texts: [e.ids for e in library.encode_batch(texts, add_special_tokens=False)])


@pytest.fixture(scope="module")
def joining_encoder(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    return library, bpe.ChunkEncoder(lambda texts: [e.ids for e in library.encode_batch(texts, add_special_tokens=False)],
                                     bpe.TokenTable(bpe.token_bytes(library)).sizes)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab '\n\t\x1c\x85　é漢!1s<|endoftext|>") | st.characters(codec="utf-8"), max_size=60), max_size=4))
def test_joined_pieces_give_the_same_tokens(joining_encoder, texts):
    library, chunks = joining_encoder
    found = chunks.encode_all((t.encode(), []) for t in texts)
    assert [ids.tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("changed", [False, True])
def test_new_words_are_encoded_together(tokenizer_file, changed):
    library, given_texts = Tokenizer.from_file(tokenizer_file), []
    if changed:  # ids then stand for other bytes than those of the text
        library.normalizer = normalizers.NFD()

    def encode_batch(texts):
        given_texts.extend(texts)
        return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]

    text = " ".join(f"wörd{k}" for k in range(5000))
    chunks = bpe.ChunkEncoder(encode_batch, bpe.TokenTable(bpe.token_bytes(library)).sizes)
    cuts = bpe.chunk_cuts(np.frombuffer(text.encode(), np.uint8)).tolist()
    assert chunks.encode(text.encode(), cuts).tolist() == library.encode(text, add_special_tokens=False).ids
    assert changed or len(given_texts) < 100


@pytest.mark.parametrize("index_bytes", [1 << 20, 10])
def test_benchmark_passages(spark, docs, index_bytes):
    items = [("b", "ONE two"), ("a", " ".join(STORY.split()[30:50])), ("c", None), ("d", "?!"), (None, "one"), ("e", "one two")]
    table = spark.createDataFrame(items, "item_id string, text string")
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = {i: re.findall(pattern, (t or "").lower().encode() if (t or "").isascii() else re.sub(
        b"[A-Z]", lambda m: m[0].lower(), (t or "").encode())) for i, t in [*TEXTS, *(x for x in items if x[0])]}
    found = decontamination.contamination(F.col("text"), table, index_bytes=index_bytes)
    for r in docs.select("doc_id", found.alias("f")).collect():
        own, hit, names = words[r.doc_id], set(), set()
        for name in "abcde":
            item = words[name]
            size = min(13, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for p in range(len(own) - size + 1):
                    if own[p:p + size] == item[k:k + size]:
                        hit |= set(range(p, p + size))
                        names.add(name)
        assert (r.f.n_words, r.f.n_hit, r.f["items"]) == (len(own), len(hit), sorted(names))


def test_surrogates_hide_and_stay_distinct(spark):
    # Personal data and keys below are made up for this test.
    texts = ["Anna Schmidt wrote to anna.s@mail.de from 192.168.4.77, call +1 (212) 555-0199.",
             "ANNA? No, Anna. Card 4111 1111 1111 1111, token = \"0123456789abcdef0123\", Иван Петров", None, "nothing here"]
    rows = surrogates.replace_entities(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"test").orderBy("doc_id").collect()
    changed = [r.text for r in rows]
    assert changed[2:] == ["", "nothing here"]
    swapped = {}
    for r in rows:
        for e in r.entities:
            value = texts[r.doc_id][e.start:e.stop]
            assert swapped.setdefault((e.kind, value), e.surrogate) == e.surrogate != value
            assert e.kind == "given" or len(re.sub(r"\w", "", value)) <= len(e.surrogate)
    assert len(set(swapped.values())) == len(swapped) == 9
    assert swapped["given", "Anna"] in surrogates.GIVEN_NAMES["latin-f"]
    assert swapped["given", "Иван"] in surrogates.GIVEN_NAMES["cyrillic-m"]
    digits = re.sub(r"\D", "", swapped["card", "4111 1111 1111 1111"])
    assert surrogates._check_digit(digits[:-1]) == digits[-1]


def test_entities_right_behind_others():
    # Addresses and numbers are made up for this test.
    text = "v10.1.2.3 call (212) 555-0199ann@mail.de or x4111111111111111"
    assert [(e["kind"], e["value"]) for e in surrogates.find_entities(text)] == [
        ("address", "10.1.2.3"), ("phone", "(212) 555-0199"), ("email", "ann@mail.de"), ("card", "4111111111111111")]


def test_persons_and_numbers_of_many_formats():
    # All names and numbers are made up for this test or are published examples.
    hidden = {
        "John Smith met Mary Jones.": "John Smith Mary Jones", "We saw Mr. Smith.": "Smith", "Dear Thandiwe, hello": "Thandiwe",
        "Best regards,\nNgozi Okwu": "Ngozi Okwu", "Ngozi Okwu said so. Okwu left.": "Ngozi Okwu Okwu", "by J. Smith": "J Smith",
        "dial 555-123-4567": "555-123-4567", "or 030 1234567 now": "030 1234567", "ou 06 12 34 56 78": "06 12 34 56 78",
        "paid by 378282246310005": "378282246310005", "to DE89 3704 0044 0532 0130 00 BY NOON": "DE89 3704 0044 0532 0130 00",
        "SSN 078-05-1120": "078-05-1120", "DNI 12345678Z": "12345678Z"}
    for text, values in hidden.items():
        assert " ".join(e["value"] for e in surrogates.find_entities(text)) == values
    for text in ("The Apache License in New York", "378282246310006", "DE88370400440532013000", "12345678A", "on 2024-01-15 10:22"):
        assert surrogates.find_entities(text) == []
    for kind, value in (("iban", "DE89 3704 0044 0532 0130 00"), ("card", "378282246310005"), ("social", "12345678Z")):
        drawn = surrogates.draw_surrogate(b"test", kind, value, 0)
        assert drawn != value and [(e["kind"], e["value"]) for e in surrogates.find_entities(drawn)] == [(kind, drawn)]


def test_there_are_surrogates_for_all_short_names(spark):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    values = [("initial", a) for a in letters] + [("family", a + b) for a in letters for b in letters.lower()]
    table = surrogates.surrogate_table(spark.createDataFrame(values, "kind string, value string"), b"k").collect()
    assert len({(r.kind, r.surrogate) for r in table}) == len(values)


def test_long_entities_get_surrogates_of_their_length():
    # The long name and token are made up for this test.
    for kind, value in (("family", "Wolfeschlegelsteinhausenbergerdorff" * 3), ("secret", "x7Zq" * 500), ("family", "王" * 99)):
        drawn = surrogates.draw_surrogate(b"test", kind, value, 0)
        assert len(drawn) == len(value) and drawn != value


def test_colliding_surrogates_are_drawn_again(spark):
    values = [(("phone"), f"+1 ({k:03d}) 555-0000") for k in range(200)] + [("secret", str(k)) for k in range(6)]
    table = surrogates.surrogate_table(spark.createDataFrame(values, "kind string, value string"), b"k").collect()
    assert len({(r.kind, r.surrogate) for r in table}) == len(values)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_likelihood(docs, order):
    rows = ngram_model.score_texts(docs, F.col("doc_id") < 10, order=order, strength=2.0).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in TEXTS}
    counts = Counter(w for i in tokens if i < 10 for w in tokens[i])
    total = sum(counts.values())
    runs, contexts = Counter(), Counter()
    for own in (["<start>", *tokens[i]] for i in tokens if i < 10):
        for k in range(1, len(own)):
            for first in range(max(0, k - order + 1), k):
                runs[tuple(own[first:k + 1])] += 1
                contexts[tuple(own[first:k])] += 1

    def share(context, word):
        if not context:
            return (counts[word] + 1) / (total + len(counts) + 1)
        return (runs[*context, word] + 2 * share(context[1:], word)) / (contexts[context] + 2)

    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        padded = ["<start>", *own]
        score = sum(math.log10(share(tuple(padded[max(0, k - order + 1):k]), padded[k])) for k in range(1, len(padded)))
        assert math.isclose(r.base_score, base) and math.isclose(r.score, score)
    # Over all known words and one unknown, probabilities add up to one after any context.
    for context in [(), *list(contexts)[:50]]:
        assert math.isclose(sum(share(context, w) for w in [*counts, "never seen"]), 1, rel_tol=1e-6)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 1 << 50), min_size=1, max_size=200, unique=True))
def test_monotone_sequences(tmp_path_factory, values):
    values = np.array(sorted(values))
    packed = ngram_model.MonotoneSequence(values, str(tmp_path_factory.mktemp("ef") / "x"))
    assert (packed[np.arange(len(values))] == values).all()
    n = np.full(len(values), len(values))
    assert (packed.find(0 * n, n, values) == np.arange(len(values))).all()
    assert (packed.find(0 * n, n, values + 1)[~np.isin(values + 1, values)] == -1).all()


def test_round_trip_gives_ids_and_text(docs, tokenizer_file):
    both = bpe.round_trip(F.col("text"), tokenizer_file)
    rows = docs.select("text", both.alias("both"), bpe.encode_text(F.col("text"), tokenizer_file).alias("ids")).collect()
    assert all(r.both.ids == r.ids and r.both.text == (r.text or "") for r in rows)


def test_archives_give_back_all_pages(spark, tmp_path):
    pages = [(3, "http://www.b.org/x", "same"), (1, "https://a.org/?q=1\r\n2", "é\r\n\r\nWARC/1.1\r\n\r\n"), (2, None, None),
             (5, "http://a.org/", "same"), (4, "http://b.org/x", ""), (6, "http://b.org/x", "same")]
    captures = web_archive.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3))
    web_archive.write_archives(captures, str(tmp_path / "warc"), pages_per_file=1)
    rows = web_archive.capture_histories(web_archive.read_archives(spark, str(tmp_path / "warc"))).collect()
    first = {"same": 3, "": 2}
    payload = {i: (h or "") for i, _, h in pages}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows} == {
        (i, len(h.encode()), base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(),
         first[h] if first.get(h, i) != i else None) for i, h in payload.items()}
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    for r in rows:
        with open(r.archive.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            assert gzip.decompress(file.read(r.length)).startswith(b"WARC/1.1\r\n")


def test_long_records_span_members(monkeypatch):
    monkeypatch.setattr(web_archive, "MEMBER_BYTES", 50)
    records = [f"WARC/1.1\r\nContent-Length: {n}\r\nA: {'b' * 30}\r\n\r\n{'c' * n}\r\n\r\n".encode() for n in (0, 300, 7)]
    packed = [web_archive.compressed_record(r) for r in records]
    assert all(p.endswith(b"\0") for p in packed)
    found = list(web_archive.parse_records(b"".join(packed)))
    assert [block for *_, block in found] == [b"", b"c" * 300, b"c" * 7]
    assert [length for _, _, length, _ in found] == [len(p) for p in packed]


@given(st.lists(st.lists(st.tuples(st.integers(0, 9), st.integers()), max_size=6), max_size=9))
def test_runs_are_merged_in_order(runs):
    runs = [sorted(run) for run in runs]
    assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_empty_tables(docs, tokenizer_file):
    none = docs.limit(0)
    assert language_id.fit_profiles(none) == {}
    assert ngram_model.score_texts(none, F.lit(True)).count() == 0
    assert surrogates.replace_entities(none, b"k").count() == 0
    found = decontamination.contamination(F.col("text"), none, item_id="doc_id")
    assert docs.select(found.alias("f")).filter("f.n_hit > 0").count() == 0
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"))
    assert web_archive.mark_revisits(pages).count() == 0


def test_pipeline_keeps_one_of_each(spark, docs):
    import corpus_pipeline

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, data_dir("sf0.001"))
        assert docs_after.columns == docs.columns
        docs = docs_after
    assert sorted(r.doc_id for r in docs.collect()) == [-3, 1, 7, 8, 10, 12, 13, 14]


def test_hashes_and_counts_travel_in_few_bits():
    rng = np.random.default_rng(0)
    keys, counts = np.unique(rng.integers(0, 1 << 51, 20_000)), rng.geometric(0.7, 20_000) - 1
    for own in (keys, keys[:2], keys[:1]):
        assert ngram_model._unpacked(ngram_model._packed(own)).tolist() == own.tolist()
    for own in (counts, counts[:0], np.array([1 << 40, 3, 0])):
        assert ngram_model._numbers(ngram_model._planes(own)).tolist() == own.tolist()
    # In whole bytes, each of these hashes would take six and each count one.
    assert len(ngram_model._packed(keys)) < 5.1 * len(keys)
    assert len(ngram_model._planes(counts)) < len(counts) / 3
