"""Operators on small made-up rows against brute force, round trips or held-out accuracy.

Personal data, credentials and addresses in these texts are invented for the tests.
"""

import random
import re
import zlib
from itertools import pairwise, product

import numpy as np
from pyspark.sql import functions as F

from saaslens.llm import (decontamination, language_mixture, line_dedup, near_vectors, ngram_join, secret_scan, sharding,
                          source_mixture, surrogates, warc)

ODD = [None, "", " \n\t ", "x", "x", "one two"]


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def _rows(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    points = [(i, (base[i % 60] + rng.normal(size=16) * (0.25 if i % 60 < 20 else 0.02)).tolist(), i % 2) for i in range(400)]
    points += [(400, points[0][1], 0), (401, None, 0), (402, [0.0] * 16, 0), (403, [float("nan")] * 16, 0), (404, points[0][1], None)]
    got = _rows(near_vectors.link_vectors(spark.createDataFrame(points, "vec_id long, embedding array<double>, label int"),
                                          shard_vectors=64), "vec_id")
    unit = np.array([p[1] for p in points[:401]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([p[2] for p in points[:401]])
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(close, False)
    found = sum(got[i]["n_links"] for i in range(401))
    assert 0.98 * close.sum() <= found <= close.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (401, 402, 403, 404))
    assert got[400]["component_id"] == 0


def test_ngram_join_matches_brute_force(make_docs):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(25):
        base = _prose(rng, words, 120).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper())
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    roots = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    roots[a] = roots[b] = min(roots[a], roots[b])
    got = _rows(ngram_join.join_documents(make_docs(texts)))
    assert [got[i]["component_id"] for i in range(len(texts))] == roots
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_ngram_join_pairs_frequent_ngrams(make_docs, monkeypatch):
    """With few words, nearly all n-grams are frequent; documents that share only one of them stay apart."""
    monkeypatch.setattr(ngram_join, "PAIRED_HOLDERS", 2)
    rng = random.Random(7)
    texts = []
    for i in range(300):
        words = rng.choice(texts).split() if i % 3 else _prose(rng, [f"w{k}" for k in range(40)], rng.choice([1, 2, 3, 5, 7, 13, 20])).split()
        texts.append(" ".join([*words, f"w{rng.randrange(40)}"] if i % 3 == 1 else words[1:] or words))
    sets = [set(t.split()) for t in texts]
    for percent in (50, 85):
        roots = list(range(len(texts)))
        for _ in range(20):
            for a in range(len(texts)):
                for b in range(a):
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        roots[a] = roots[b] = min(roots[a], roots[b])
        got = _rows(ngram_join.join_documents(make_docs(texts), n=1, percent=percent))
        assert [got[i]["component_id"] for i in range(len(texts))] == roots


def test_one_frequent_ngram_makes_no_family(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRED_HOLDERS", 2)
    groups = spark.createDataFrame([(i, 10, [1, 100 + i // 2, 200 + i], i) for i in range(50)],
                                   "group_id long, n_shingles long, prefix array<long>, prefix_end long")
    assert ngram_join._families(groups.where("group_id % 2 = 0"), 85).count() == 0


def test_mixture_meets_targets(make_docs):
    rng = random.Random(3)
    texts = ODD + [_prose(rng, "abc", rng.randint(1, 60)) for _ in range(900)]
    sources = [None if i % 50 == 0 else f"s{min(i % 9, 4)}" for i in range(len(texts))]
    rows = list(_rows(source_mixture.mix_sources(make_docs(texts, sources=sources))).values())
    assert len(rows) == len(texts)
    for source in set(sources):
        mine = [r for r in rows if r["source"] == source]
        taken = sum(r["mixture"]["size"] * len(r["mixture"]["draws"]) for r in mine)
        assert abs(taken - mine[0]["mixture"]["target"]) <= 60
        assert mine[0]["mixture"]["source_size"] == sum(r["mixture"]["size"] for r in mine)
    assert all(len(r["mixture"]["draws"]) <= 2 for r in rows)


def test_line_index_is_reversible(make_docs):
    shared = "this line is shared by many of the documents here"
    docs = make_docs([None, "", *[f"{shared.upper() if i % 2 else shared} \nown {i}" for i in range(8)]])
    full = line_dedup.LineIndex.build(docs)
    kept = _rows(full.drop_common_lines(docs))
    assert [kept[i]["n_dropped"] for i in range(10)] == [0, 0, 1, 1, 1, 1, 1, 1, 1, 0]
    assert kept[2]["kept_text"] == "own 0" and kept[0]["n_lines"] == 1
    last, rest = docs.where("doc_id = 9"), docs.where("doc_id < 9")
    smaller = full.remove(last, rest)
    fresh = line_dedup.LineIndex.build(rest)
    assert sorted(smaller.counts.collect()) == sorted(fresh.counts.select(smaller.counts.columns).collect())
    assert _rows(smaller.drop_common_lines(rest))[8]["n_dropped"] == 0
    few = full.remove(docs.where("doc_id > 4"), docs.where("doc_id <= 4"))
    assert all(r["n_dropped"] == 0 for r in _rows(few.drop_common_lines(docs.where("doc_id <= 4"))).values())


def test_lines_go_to_filters_too_large_to_send(make_docs, monkeypatch):
    rng = random.Random(8)
    common = [f"{i} is a long line that several of these documents have in common" for i in range(300)]
    texts = [None, "", *["\n".join([*rng.sample(common, 12), f"{i} is a long line of this document and of no other one"]) for i in range(200)]]
    docs = make_docs(texts).withColumns({name: F.lit("own") for name in ("drops", "rewritten", "dropping_doc")})
    index = line_dedup.LineIndex.build(docs)
    sent = _rows(index.drop_common_lines(docs))
    assert sent[2]["drops"] == sent[2]["rewritten"] == "own" and sum(r["n_dropped"] for r in sent.values()) > 1000
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BYTES", 0)
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 1)
    sharded = line_dedup.LineIndex.build(docs)
    assert sharded.shards == 512 > index.shards
    monkeypatch.setattr(line_dedup, "FILTER_COPIES", 3)
    assert _rows(sharded.drop_common_lines(docs)) == _rows(index.drop_common_lines(docs)) == sent
    holders = {line: [i for i, t in enumerate(texts) if line in (t or "").split("\n")] for line in common}
    for i, text in enumerate(texts):
        kept = [line for line in (text or "").split("\n") if len(holders.get(line, [])) < 5 or holders[line][-1] == i]
        assert sent[i]["kept_text"] == "\n".join(kept)


def test_an_overflowing_filter_forgets_one_entry_at_a_time():
    members = line_dedup.CuckooFilter(1)
    same = np.full(30, 77, np.int64)
    members.add(same)
    assert members.rest
    for left in range(29, 0, -1):
        members.discard(same[:1])
        assert members.contains(same[:1]).all(), left
    members.discard(same[:1])
    assert not members.contains(same[:1]).any()


def test_cuckoo_filter_forgets_nothing_it_holds():
    keys = np.random.default_rng(4).integers(-2**62, 2**62, 3000)
    members = line_dedup.CuckooFilter(3000)
    members.add(keys)
    members.discard(keys[:1000])
    loaded = line_dedup.CuckooFilter.load(members.dump())
    assert loaded.contains(keys[1000:]).all() and loaded.contains(keys[:1000]).mean() < 0.05


def test_secret_field_adds_spans_beyond_patterns(make_docs):
    rng = random.Random(5)

    def code(alphabet="abcdef0123456789", n=32):
        return "1" + "".join(rng.choice(alphabet) for _ in range(n))
    texts = [f"we set token = {code()} here" for _ in range(150)] + [f"order number {code('0123456789', 15)} came" for _ in range(150)]
    field = secret_scan.train(make_docs(ODD + texts))
    hidden = "we set credential " + code().upper() + " here"
    assert [s[0] for s in secret_scan.find_secrets(hidden, field)] == ["learned"]
    assert not secret_scan.find_secrets("order number 1234567890123456 came", field)
    assert secret_scan.known_secrets('é API_KEY: "abcdef" token=abc')[0] == ("assign", 2, 18)


def test_secret_field_decodes_whole_sentences():
    """The best tags are those of a search through all taggings, also where a sentence falls apart."""
    rng = np.random.default_rng(12)
    for scale in (0.3, 1, 3) * 20:
        field = secret_scan.SecretField.empty()
        field.moves = np.where(field.moves < 0, field.moves, rng.normal(size=(3, 3)) * scale)
        scores = rng.normal(size=(14, 3)) * 3 + [rng.choice([0, 3, 6]), 0, 0]
        tags = field.decode(scores, np.array([0, 5, 6]))
        for a, b in ((0, 5), (5, 6), (6, 14)):
            paths = product(range(3), repeat=b - a)
            value = {p: scores[range(a, b), list(p)].sum() + sum(field.moves[m] for m in pairwise(p))
                     for p in map(tuple, paths) if p[0] != secret_scan.INSIDE}
            assert max(value, key=value.get) == tuple(tags[a:b])


def test_long_sentences_give_examples_to_their_end():
    text = "word " * 3000 + "token: abcdefgh1234 and more. Next one"  # a made-up credential
    pieces = list(secret_scan.examples_of(text))
    assert "".join(text[a:b] for a, b in pieces) == text and len(pieces) > 7
    assert any("abcdefgh1234" in text[a:b] for a, b in pieces)


def test_secret_field_finds_short_secrets_and_keys_without_digits(make_docs):
    rng = random.Random(15)

    def mixed(letters="bcdfghjkmnpqrstvwxz", n=6):
        return "".join(rng.choice(letters) for _ in range(n))
    texts = [f"my password: {mixed()}{rng.randint(10, 99)}{mixed(n=1)} works" for _ in range(150)]
    texts += [f"the token = {mixed('bcdfghjkBCDFGHJK', 30)} works" for _ in range(150)]
    texts += [_prose(rng, "my the house pwd is works key water of 12 2024 and".split(), 12) for _ in range(300)]
    model = secret_scan.train(make_docs(texts))
    for secret in ("huntrs42x", "kdGhBfCjKbHdFgJcBkDhGfCbJdKgHc"):
        text = f"my pwd is {secret} works"
        assert secret_scan.find_secrets(text, model) == [("learned", 10, 10 + len(secret))]
    assert not secret_scan.find_secrets("my house is of water and works", model)


def test_shards_are_contiguous_and_even(make_docs):
    rng = random.Random(6)
    texts = ODD + ["é" * rng.randint(0, 300) for _ in range(500)]
    docs = make_docs(texts)
    sharded = sharding.shard_by_bytes(docs, n_shards=7)
    assert sharded.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    rows = sorted(sharded.withColumn("bytes", sharding.record_bytes(F.col("text")))
                  .withColumn("crc32", sharding.text_checksum(F.col("text"))).collect(), key=lambda r: r["doc_id"])
    assert [(r["text"], r["source"], r["size"]) for r in rows] == [(t, "s", "x") for t in texts]
    assert [r["bytes"] for r in rows] == [len((t or "").encode()) + 16 for t in texts]
    assert [r["crc32"] for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in range(7):
        mine = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in mine] == list(range(len(mine)))
        assert abs(sum(r["bytes"] for r in mine) - sum(r["bytes"] for r in rows) / 7) <= 616


def test_surrogates_keep_form_and_identity(make_docs):
    texts = [None, "", "nothing here", "Mr Byron wrote to ada.b@mail.org, 4539 5787 6362 1486.", "Mrs Byron (+1 (017) 555-7713) at 10.2.3.4"]
    rows = _rows(surrogates.pseudonymise(make_docs(texts), b"key"))
    assert [rows[i]["text"] for i in range(3)] == texts[:3]
    assert rows[3]["replaced"] == ["person", "email", "card"] and rows[4]["replaced"] == ["person", "phone", "ip"]
    assert not re.search(r"Byron|ada\.b|4539|7713|10\.2\.3\.4", rows[3]["text"] + rows[4]["text"])
    assert re.search(r"Mr (\w+)", rows[3]["text"])[1] == re.search(r"Mrs (\w+)", rows[4]["text"])[1]
    digits = re.sub(r"\D", "", rows[3]["text"])
    assert surrogates.luhn_digit(digits[:-1]) == int(digits[-1])
    assert len({surrogates.permute(b"k", i, 1000) for i in range(1000)}) == 1000


def test_surrogates_cover_whole_names_and_phone_groupings(make_docs):
    texts = ["Mr Hans Peter Müller met Dr. J. Smith.", "Mr O'Brien, Prof. Dr. Müller and Frau von der Leyen-Klein", "Ms Ada Byron wrote.\nHe likes Byron's work, and Ada.",
             "+33 1 23 45 67 89", "+49 30 12345678", "01 23 45 67 89", "030 12345678", "8 (495) 123-45-67", "+44 (0)20 7946 0958", "on 01.02.2024 10:30"]
    rows = _rows(surrogates.pseudonymise(make_docs(texts), b"key"))
    found = [rows[i]["text"] for i in range(len(texts))]
    assert not re.search("Hans|Peter|Müller|J[.]|Smith|Brien|Leyen|Klein|Ada|Byron", " ".join(found))
    assert re.search(r"(\w+) met", found[0])[1] == re.search(r"Prof[.] Dr[.] (\w+)", found[1])[1]
    assert re.fullmatch(r"Ms (\w+) (\w+) wrote[.]\nHe likes \2's work, and \1[.]", found[2])
    assert all(rows[i]["replaced"] == ["phone"] for i in range(3, 9)) and found[9] == texts[9]


def test_accounts_and_phones_keep_their_country(make_docs):
    texts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "DE88370400440532013000", "+49 30 12345678", "+44 (0)20 7946 0958",
             "030 12345678", "+1 (212) 555-7713", "0033 1 23 45 67 89"]
    docs = make_docs(texts).withColumn("swapped", F.lit("own"))
    rows = _rows(surrogates.pseudonymise(docs, b"key"))
    new = [rows[i]["text"] for i in range(len(texts))]
    valid = [surrogates.iban_check(c[:2], c[4:]) == int(c[2:4]) for c in (n.replace(" ", "") for n in new[:3])]
    assert valid == [True, True, False] and [n[:2] for n in new[:3]] == ["DE", "GB", "DE"]
    assert re.fullmatch(r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d", new[1])
    forms = [r"\+49 [1-9]\d \d{8}", r"\+44 \(0\)[1-9]\d \d{4} \d{4}", r"0[1-9]\d \d{8}", r"\+1 \([1-9]\d\d\) \d{3}-\d{4}", r"0033 [1-9]( \d\d){4}"]
    assert all(re.fullmatch(form, n) for form, n in zip(forms, new[3:])) and not set(new) & set(texts)
    assert rows[0]["swapped"] == "own"
    assert len({surrogates.replace_entity(b"k", "phone", f"+49 {n:02}") for n in range(100)}) == 100


def test_different_people_get_different_surrogates(make_docs):
    firsts = [a + b for a in ("Al", "Ber", "Cor", "Dan", "El") for b in ("an", "do", "fin", "mar", "ton", "vin")]
    texts = [f"Mr {first} Smith" for first in firsts] + ["Dr Ada Byron", "Ms Ada Byron", "Dr A. Byron"]
    rows = _rows(surrogates.pseudonymise(make_docs(texts), b"key"))
    assert len({rows[i]["text"] for i in range(30)}) == 30
    ada, again, short = (rows[i]["text"].split(" ")[1:] for i in range(30, 33))
    assert ada == again and ada[0].endswith("a") and short == [ada[0][0] + ".", ada[1]]


def test_passages_match_brute_force(spark, make_docs):
    rng = random.Random(7)
    words = ["of", "the", "a", "to", "é", "in", "b2"]
    items = [_prose(rng, words, n) for n in (1, 3, 13, 20, 40)] + [None, "--"]
    texts = ODD + [_prose(rng, words, 60) + " , " + rng.choice(items[2:5]).upper().replace("É", "é") for _ in range(40)]
    split = decontamination.split_words
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for slice_bytes in (10_000, 100):
        got = _rows(decontamination.mark_passages(make_docs(texts), benchmark, slice_bytes=slice_bytes))
        for i, text in enumerate(texts):
            w, hit, names = split(text), set(), set()
            for name, item in enumerate(items):
                p = split(item)
                m = min(13, len(p))
                for s in range(len(p) - m + 1 if m else 0):
                    for at in range(len(w) - m + 1):
                        if w[at:at + m] == p[s:s + m]:
                            hit |= set(range(at, at + m))
                            names.add(str(name))
            found = got[i]["passages"]
            assert {k for s in found["spans"] for k in range(s["first"], s["last"] + 1)} == hit
            assert found["items"] == sorted(names) and found["n_words"] == len(w)


def test_languages_and_mixtures(make_docs):
    rng = random.Random(8)
    words = {"en": "the and of house water", "de": "und der nicht straße haus", "xx": "ñu qué cómo añil zorro"}
    texts = {k: [_prose(rng, v.split(), 80) for _ in range(30)] for k, v in words.items()}
    docs = make_docs(sum(texts.values(), []), langs=[k for k in texts for _ in range(30)])
    rows = _rows(language_mixture.detect_documents(docs))
    assert all(r["language"]["lang_pred"] == r["lang"] for r in rows.values())
    model = language_mixture.train(docs)
    mix = model.mixture(texts["en"][0] + " " + texts["de"][0])
    assert set(mix) == {"en", "de"} and abs(mix["en"] - 0.5) < 0.15
    odd = _rows(language_mixture.detect_documents(make_docs([*ODD, "123 !"]), docs))
    assert [odd[i]["language"]["lang_pred"] for i in (0, 1, 2, 6)] == ["und"] * 4


def test_second_language_is_found_behind_a_misleading_one():
    text = "the quick brown fox jumps over a lazy dog while seven wizards mix big potions"
    bins = np.unique(language_mixture.ngram_bins(text))
    table = np.full((language_mixture.BINS, 3), 1e-9)
    table[bins, 0] = np.where(np.arange(len(bins)) % 5 < 3, 1e-3, 1e-5)
    table[bins, 1] = np.where(np.arange(len(bins)) % 5 < 3, 1e-5, 1e-3)
    table[bins[3], 2] = 1.0
    model = language_mixture.LanguageModel(["main", "second", "rare"], table)
    assert set(model.mixture(text, penalty=3)) == {"main", "second"}


def test_warc_round_trip(spark, tmp_path):
    big = "".join(random.Random(9).choices("abcdefgh", k=17_000_000))
    pages = [(0, "http://a.example/", "é" * 80), (1, "http://b.example/\r\nx", "é" * 80), (2, None, None), (3, "u", "short"),
             (4, "u", "short"), (5, "v", big), (6, "w", "a\r\n\r\nb" * 30)]
    path = str(tmp_path / "warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    rows = _rows(warc.read_warc(spark, path), "page_id")
    assert all(r["verified"] for r in rows.values()) and len(rows) == len(pages)
    for page_id, url, html in pages:
        row = rows[str(page_id)]
        assert row["url"] == url and row["payload_bytes"] == len((html or "").encode())
        if page_id == 1:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", "0", None)
        else:
            assert row["record_type"] == "response" and bytes(row["payload"]).decode() == (html or "")


def test_warc_keeps_both_payloads_of_a_repeated_id(spark, tmp_path):
    pages = [(0, "a", "x" * 200), (1, "b", "y" * 200), (2, "c", "x" * 200), (2, "c", "y" * 200), (2, "c", "z" * 200)]
    path = str(tmp_path / "warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = sorted((r["page_id"], r["refers_to"] or "", bytes(r["payload"] or b"")[:1]) for r in warc.read_warc(spark, path).collect())
    assert got == [("0", "", b"x"), ("1", "", b"y"), ("2", "", b"z"), ("2", "0", b""), ("2", "1", b"")]


def test_empty_tables_give_no_rows(spark, make_docs):
    none = make_docs([])
    empty = spark.createDataFrame([], "item_id long, text string")
    for result in (ngram_join.join_documents(none), source_mixture.mix_sources(none), sharding.shard_by_bytes(none),
                   line_dedup.LineIndex.build(none).drop_common_lines(none), surrogates.pseudonymise(none),
                   decontamination.mark_passages(none, empty), language_mixture.detect_documents(none),
                   near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.count() == 0
    assert secret_scan.train(none).weights.any() == np.False_
