"""Each operator against a brute-force version, on odd rows, and on an empty table."""

import io
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizgleaner.llm import (
    bpe_words, decontamination, host_rules, license_index, quality_votes, secret_formats, simhash_anchors,
    token_files, toxicity, web_archives,
)
from bizgleaner.operators import components
from samples import frame, odd_documents

VOCABULARY = bpe_words.vocabulary_path()


def counted(rows):
    return Counter(map(repr, rows))


# -- byte-pair words and token files ---------------------------------------------------


def library_ids(text):
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts():
    tokenizer, encoder = Tokenizer.from_file(VOCABULARY), token_files.text_encoder(VOCABULARY)
    r = random.Random(1)
    parts = ["a", "Hello", "ß", " ", " ", "  ", "\n", "\t", " ", "'s", "12", "!", "<|endoftext|>", "\0", "日本", "\x1c", "🙂"]
    for _ in range(3_000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(12)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        words = bpe_words.encode_words(tokenizer, bpe_words.split_words(text))
        assert np.frombuffer(b"".join(words), "<u4").tolist() == ids == encoder(text).tolist(), text


def test_encode_and_decode_documents(spark):
    encoded = bpe_words.encode_documents(frame(spark), VOCABULARY, chunk_chars=50_000)
    rows = bpe_words.decode_documents(encoded, VOCABULARY).collect()
    assert counted((r.doc_id, r.token_ids, r.decoded) for r in rows) == counted(
        (i, library_ids(t), t or "") for i, t, *_ in odd_documents())
    assert bpe_words.encode_documents(frame(spark, []), VOCABULARY).count() == 0


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 9], [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144], [7] * 16])
def test_code_lengths_are_limited_and_complete(counts):
    lengths = token_files.code_lengths(np.array(counts), 4)
    used = lengths[np.array(counts) > 0]
    assert used.max() <= 4 and (lengths[np.array(counts) == 0] == 0).all()
    assert len(used) == 1 or (2.0 ** -used).sum() == 1


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5_000])
def test_packed_ids_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.02, n), 3_000)
    lengths = token_files.code_lengths(np.bincount(ids, minlength=2))
    packed, checkpoints = token_files.pack(ids, token_files.canonical_codes(lengths), lengths)
    assert (token_files.unpack(packed, checkpoints, n, token_files.decoding_table(lengths)) == ids).all()


def test_token_file_round_trip(spark, scratch):
    token_files.write_token_file(frame(spark), f"{scratch}/file", VOCABULARY, 2, block=3_000)
    rows = sorted(token_files.read_token_file(spark, f"{scratch}/file").collect(), key=lambda r: r.start)
    assert counted((r.doc_id, r.ids) for r in rows) == counted((i, library_ids(t) + [2]) for i, t, *_ in odd_documents())
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    digests = token_files.read_token_file(spark, f"{scratch}/file", digest=True).collect()
    assert {(r.start, r.ids_crc32) for r in digests} == {(r.start, zlib.crc32(np.array(r.ids, "<u4"))) for r in rows}
    token_files.write_token_file(frame(spark, []), f"{scratch}/empty", VOCABULARY, 2)
    assert token_files.read_token_file(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + " b"])
def test_very_long_white_space(text):
    assert token_files.text_encoder(VOCABULARY)(text).tolist() == library_ids(text)


# -- secrets -----------------------------------------------------------------------------


def brute_spans(text):
    # the name in either case, then a value of its own alphabet
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                        r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{secret_formats.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


def made_up_secrets():
    """Texts with credentials invented for the test."""
    r = random.Random(7)
    pick = lambda alphabet, n: "".join(r.choice(alphabet) for _ in range(n))
    hexes, capitals = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    texts = []
    for i in range(80):
        texts += [f"é the Password = '{pick(hexes, 18)}' of day {i}", f"key AKIA{pick(capitals, 16)} here",
                  f'token: "{pick(hexes, 40)}" and internationalization of {pick("aeiourstln", 20)}', "secret: short",
                  f"nobody named {pick(hexes, 30)} yet"]
    return texts


def test_secrets(spark):
    texts = made_up_secrets() + ["password=token=abcdefgh12", "api_key: AKIAAKIA12", None, ""]
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = {r.doc_id: r.secret_spans for r in secret_formats.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert [s for s in found[i] if not s.startswith("format")] == brute_spans(text or ""), text
    # the inferred formats find most bare values of a known shape and no ordinary long words
    inferred = [i for i in found if any(s.startswith("format") for s in found[i])]
    assert len(inferred) > 60 and all("nobody" in texts[i] for i in inferred)
    redacted = secret_formats.redact_secrets(docs)
    assert redacted.columns == docs.columns
    clean = {r.doc_id: r.text for r in redacted.collect()}
    assert clean[len(texts) - 2] is None and clean[3] == texts[3] and clean[1] == "key [secret] here"


def test_formats_learn_length_but_not_from_long_values(spark):
    """The credentials are invented for the test."""
    r = random.Random(9)
    value = lambda n: "".join(r.choice("0123456789abcdefghij") for _ in range(n))
    texts = [f"token={value(24)} and {'word' * 5}{i % 7}" for i in range(200)] + [f"secret={value(2_000_000)}"]
    examples = secret_formats.gather_examples(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    assert len(examples["assign"]) == 200 and max(map(len, examples["assign"])) == 24
    automaton = secret_formats.infer_automaton(["ab1" * 8] * 300)
    likelihood = lambda n: secret_formats.log_likelihood(automaton, "ab1" * n)
    assert likelihood(8) > likelihood(4)


# -- licences ------------------------------------------------------------------------------


def test_licenses(spark):
    r = random.Random(2)
    parts = ["CC BY", "cc", "by", "General Public License", "all rights reserved.", "license", "all", "rights",
             "Licensed under the Apache License, Version 2.0", "é", "general", "public"]
    texts = [" ".join(r.choice(parts) for _ in range(r.randrange(25))) for _ in range(150)] + [None, "", "!"]
    docs = frame(spark, [(i, t, None, "clash") for i, t in enumerate(texts)])
    rows = license_index.scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = (texts[row.doc_id] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        expected = {(n.label, i) for n in license_index.PHRASES for i in range(len(words))
                    if words[i:i + len(n.words)] == n.words}
        places = {(p.label, p.start) for p in row.license_places}
        assert {p for p in places if p[0] != "apache-2.0"} == expected and row.n_words == len(words)
        assert ("apache license, version 2.0" in text) == any(p[0] == "apache-2.0" for p in places)
    assert license_index.scan_licenses(frame(spark, [])).count() == 0


def test_short_license_statements(spark):
    texts = {"Released under the MIT License.": "mit", "Apache License, Version 2.0": "apache-2.0",
             "SPDX-License-Identifier: BSD-3-Clause": "bsd", "Mozilla Public License 2.0": "mpl-2.0",
             "ISC License": "isc", "CC0 1.0 Universal": "cc0"}
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate([*texts, "mit der Bahn"])])
    found = {r.doc_id: {p.label for p in r.license_places} for r in license_index.scan_licenses(docs).collect()}
    assert [found[i] for i in range(6)] == [{label} for label in texts.values()] and not found[6]


# -- archives ------------------------------------------------------------------------------


def test_archives(spark, scratch):
    pages = [(1, "u1", "same"), (5, "u5", "same"), (3, "u3", "same"), (7, None, None), (8, "u 8", ""), (9, "u9", "é" * 70_000),
             (None, "x", "alone"), (4, "u4", "twice"), (4, "u4", "twice")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = web_archives.write_archives(df, f"file://{scratch}/archives", archive_bytes=400)
    rows = web_archives.read_archives(archives, f"file://{scratch}/archives").collect()
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    last = {"same": 5, "": 8}
    expected = set()
    for i, _, html in pages:
        other = last.get(html or "")
        other = None if other == i else other
        body = (html or "").encode()
        expected.add((i, len(body), web_archives.payload_digest(body), "revisit" if other else "response", other))
    assert got == expected and len(rows) == len(pages)


def test_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(300).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 90) as html").repartition(30)
    folder = f"file://{scratch}/archives"
    records = web_archives.read_archives(web_archives.write_archives(pages, folder, archive_bytes=100), folder)
    assert records.select(F.spark_partition_id()).distinct().count() > 10 and records.count() == 300


def test_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open("a", "w", force_zip64=True) as member:
            member.write(b"payload")
        archive.writestr("b", b"other", compress_type=zipfile.ZIP_DEFLATED)
        archive.comment = b"PK"
    data = out.getvalue()
    members = web_archives.read_directory(pa.PythonFile(io.BytesIO(data), "r"))
    assert list(members) == ["a"]
    at, size = members["a"]
    assert data[at:at + size] == b"payload"


# -- decontamination -----------------------------------------------------------------------


def brute_hits(text, items, width):
    words, hit, found = decontamination.words_of(text), set(), set()
    for item, item_text in items:
        other = decontamination.words_of(item_text)
        n = min(width, len(other))
        windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pass_words", [10_000, 40])
def test_contamination(spark, pass_words):
    r = random.Random(4)
    text = lambda n: " ".join(r.choice(["a", "B", "c-", "dé"]) for _ in range(n))
    items = [(i, text(r.choice([1, 3, 5, 9]))) for i in range(2, 25)] + [(30, None), (31, "!"), (2, "a b a b a b")]
    docs = [(i, text(r.randrange(60)), None, None) for i in range(60)] + [(77, None, None, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(frame(spark, docs), benchmark, width=5, pass_words=pass_words).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in found} == {
        i: brute_hits(t, items, 5) for i, t, *_ in docs}


# -- host rules ------------------------------------------------------------------------------


def brute_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(triples)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)),
            len({i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}))


def test_text_statistics():
    r = random.Random(9)
    for _ in range(500):
        text = "".join(r.choice(["a ", "b ", "é ", "\n", "#", " \n", "a b c\n", " "]) for _ in range(r.randrange(40)))
        assert host_rules.text_statistics(text) == brute_statistics(text), text


def test_host_rules(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 else "short", "mixed") for i in range(100)]
    rows += [(200 + i, good if i == 0 else "short", "bad") for i in range(80)] + [(300, good, None), (301, None, None)]
    rows += [(400 + i, good if i else "short", f"host{i % 7}") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in host_rules.apply_host_rules(docs).collect()}
    assert len(kept) == len(rows)
    for i, text, host in rows:
        assert kept[i] == (text == good and host != "bad"), (i, host)
    assert host_rules.apply_host_rules(docs.limit(0)).count() == 0


def test_unnatural_texts_and_their_hosts_go(spark):
    words = [f"word{i}" for i in range(60)]
    good, symbols = " ".join(words), " | ".join(words)
    lines = "\n".join([" ".join(words[:50]), *["x"] * 8])
    texts = [good, symbols, lines, " ".join(w * 3 for w in words), " ".join(w[-2:] for w in words)]
    rows = [(i, text, f"host{i}") for i, text in enumerate(texts)]
    rows += [(10 + i, good, f"host{i % 9}") for i in range(900)]
    rows += [(1000 + i, symbols if i % 10 < 7 else good, "tables") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in host_rules.apply_host_rules(docs).collect()}
    assert {i for i, r in found.items() if r.kept} == {0, *range(10, 910)}
    assert not any(r.base_failed for r in found.values())


# -- classifiers -----------------------------------------------------------------------------


def test_quality_votes(spark):
    r = random.Random(6)
    prose = lambda: " ".join(r.choice(["the", "river", "runs", "down.", "Then", "it", "ends,"]) for _ in range(60))
    noise = lambda: " ".join(r.choice(["AB%%%", "C$$$", "| X |", "###"]) for _ in range(60))
    labelled = spark.createDataFrame([(f(), label) for _ in range(40) for f, label in ((prose, 1), (noise, 0))],
                                     "text string, label int")
    voters = quality_votes.fit_voters(labelled)
    docs = frame(spark, [(i, (prose if i % 2 else noise)(), None, None) for i in range(40)] + [(40, None, None, None)])
    scores = {r.doc_id: r.quality_score for r in quality_votes.score_quality(docs, voters).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(40)) and scores[40] == 0.5
    nobody = quality_votes.fit_voters(labelled.limit(0))
    assert {r.quality_score for r in quality_votes.score_quality(docs, nobody).collect()} == {1.0}


def test_toxicity(spark):
    """The insults are invented words."""
    r = random.Random(8)
    text = lambda *extra: " ".join(r.sample([f"plain{r.randrange(999)}x" for _ in range(30)] + list(extra), 30 + len(extra)))
    rows = [(text(r.choice(["grobnik", "vexolite"]) + r.choice(["", "s", "ish"])), 1) for _ in range(60)]
    rows += [(text(), 0) for _ in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert {e[:5] for e in lexicon.weights} == {"grobn", "vexol"}
    lexicon.exceptions = ("grobnik cheese",)
    texts = ["a GR0BN1K here", "grоbnik", "plain words", "some grobnik cheese", "", None, "vexolité!"]
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    scores = {r.doc_id: r.toxicity_score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert [scores[i] >= 0.5 for i in range(7)] == [True, True, False, False, False, False, True]
    assert not toxicity.learn_lexicon(spark.createDataFrame([], "text string, label int")).weights


def test_rare_toxic_words_and_accents(spark):
    """The insults are invented words; two of them are harmless without their accents."""
    rows = [(f"grobnik {'ab' * i}", 1) for i in range(1, 400)] + [(f"zelqué murvà {'cd' * i}", 1) for i in range(1, 5)]
    rows += [(f"zelque murva {'ef' * i}", 0) for i in range(1, 400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    texts = ["a zelqué and MURVÀ", "zelque murva", "one zelqué alone, zelqué", "grobnik"]
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    scores = {r.doc_id: r.toxicity_score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert [scores[i] >= 0.5 for i in range(4)] == [True, False, False, True] and scores[1] == 0 < scores[2]


@pytest.mark.parametrize("insult, text", [("कूबीलो", "यह कूबीलो है"), ("뷁쀍", "저 뷁쀍은 안녕"), ("齉龘", "他是齉龘先生"), ("ฬึฆ๊ฌ", "เขาฬึฆ๊ฌมาก")])
def test_toxic_words_of_other_scripts(insult, text):
    """The insults are made up for the test."""
    assert insult in toxicity.beginnings(text)
    strength = toxicity.Lexicon({insult: 5.0}).matcher()
    assert strength(text) > 4.9 and strength(text.replace(insult, "")) == 0


# -- near-duplicates ---------------------------------------------------------------------------


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    r = random.Random(11)
    links = [(i, i + 1) for i in range(60)] + [(100 + r.randrange(50), 100 + r.randrange(50)) for _ in range(40)]
    found = components.connected_components(spark.createDataFrame(links + links[:5] + [(None, 3)], "a long, b long"))
    expected = smallest_reachable({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: expected[n] for n in linked}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_pairs_are_all_found(spark):
    r = random.Random(12)
    values = set()
    for _ in range(60):
        value = r.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(r.randrange(1, 4)):
                value ^= 1 << r.randrange(64)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    pairs = simhash_anchors.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {tuple(p) for p in pairs.collect()} == expected and len(expected) > 100


def test_near_duplicates(spark):
    rows = odd_documents()
    long = " ".join(f"w{i}" for i in range(3_000))
    rows += [(900, long, None, None), (901, long + " end", None, None), (902, "start " + long, None, None)]
    prints = [simhash_anchors.fingerprint(t) for _, t, *_ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 3]
    group = smallest_reachable(range(len(rows)), links)
    first = {}
    for i, (doc, *_) in enumerate(rows):
        first[group[i]] = min((x for x in (first.get(group[i]), doc) if x is not None), default=None)
    found = simhash_anchors.near_duplicates(frame(spark, rows)).collect()
    assert counted((r.doc_id, r.fingerprint, r.component_id) for r in found) == counted(
        (doc, prints[i], first[group[i]]) for i, (doc, *_) in enumerate(rows))
    kept = simhash_anchors.keep_first_copies(frame(spark, rows))
    ids = {r.doc_id for r in kept.collect()} - {None}
    assert ids == set(first.values()) - {None} and 901 not in ids and 902 not in ids
    assert simhash_anchors.near_duplicates(frame(spark, [])).count() == 0
