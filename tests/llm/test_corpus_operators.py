"""Corpus operators against plain versions, on small rows that include odd ones. All texts and credentials are made up."""

import base64
import hashlib
import io
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (bpe, chat_format, exact_dedup, mixing, near_duplicates, quality_rules, secret_scan, toxicity, url_rules,
                        web_archive)

DOCS = "doc_id long, text string, source string, _group string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, repeated rows, nulls, blanks and a long text; ids, sources and an extra column vary."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeioubcdfg") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(rng.choice([3, 60, 200]))) + "." for _ in range(12)]
    near = []
    for text in base[:6]:
        for _ in range(3):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
            near.append(" ".join(words))
    texts = base + near + [base[0], base[1], None, "", " \n ", "one", "one", "É ß 👍\n" * 60, " ".join(word() for _ in range(20000))]
    rows = [(i, text, [None, "a", "b", "c"][i % 4], "x") for i, text in enumerate(texts)]
    return rows + [rows[3], (None, base[2], None, None)]


def shingles(text):
    words = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_exact_copies(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    clashing = lambda chunk: F.struct(F.lit(1).alias("one"), F.lit(1).alias("two"))  # every chunk gets the same identifier
    for found in (exact_dedup.exact_copies(docs), exact_dedup.exact_copies(docs, identify=clashing)):
        found = found.collect()
        assert len(found) == len(rows)
        for row in found:
            same = [r[0] for r in rows if hashlib.sha256((r[1] or "").encode()).hexdigest() == row.text_sha256]
            assert (row.keep_id, row.group_size) == (max(i for i in same if i is not None), len(same))
            assert row.kept == (row.doc_id == row.keep_id)
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark, rows):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
    assert near_duplicates.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_ids_of_near_copies_are_written_by_many_tasks(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        near_duplicates.near_copies(spark.createDataFrame(rows, DOCS))
    finally:
        spark.conf.set(merging, before)
    assert len(list((tmp_path / "near-copies" / "wanted").glob("part-*"))) > 1


def test_quality_figures_and_line_rules(spark, rows):
    prose = "The river runs past the old mill and turns to the sea.\n"
    text = "".join(f"{i} {prose}" for i in range(12))
    extra = [(100, text, "a", "x"), (101, text + "HOME ### | ABOUT ###\n", "a", "x"), (102, re.sub(r"(\S)( |\n)", r"\1###\2", text), "a", "x")]
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows + extra, DOCS)).collect()
    texts = {r[0]: r[1] or "" for r in rows + extra if r[0] is not None}
    for row in found:
        if row.doc_id is None:
            continue
        words = WORD.findall(texts[row.doc_id])
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = {w: windows.count(w) for w in set(windows)} if len(windows) < 2000 else None
        if count is not None:
            covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
            assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
    kept = {row.doc_id: row.kept for row in found}
    lines = {row.doc_id: row.clean_text for row in found}
    assert (kept[102], "###" in lines[101]) == (False, False)


def test_only_scripts_with_case_can_shout(spark):
    rng = random.Random(11)
    scripts = ["النهر يجري قرب الطاحونة القديمة ثم يصل إلى البحر الواسع", "הנהר זורם ליד הטחנה הישנה ואז פונה אל הים הגדול",
               "नदी पुरानी चक्की के पास से बहती हुई समुद्र तक जाती है", "강은 오래된 방앗간 옆을 지나 넓은 바다로 천천히 흘러 간다",
               "แม่น้ำ ไหล ผ่าน โรงสี เก่า แล้ว เลี้ยว ไป สู่ ทะเล", "ᎠᎹ ᎤᏪᏴ ᎦᏙᎯ ᏧᏓᎴᏅᏓ ᎠᏂᏴᏫ ᎣᏏᏲ ᏩᏙ ᏣᎳᎩ ᎦᏬᏂᎯᏍᏗ"]
    # Lines of shuffled words, so that few runs of words repeat; every other one names something in capitals.
    clean = ["\n".join(" ".join(rng.sample(s.split(), 8) + ["USB"] * (k % 2)) for k in range(12)) for s in scripts]
    loud = [text + "\nBUY IT NOW\nКУПИ ЭТО СЕЙЧАС\n12 34 56" for text in clean]
    found = quality_rules.quality_verdicts(spark.createDataFrame(list(enumerate(clean + loud)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.kept, r.n_lost_words, r.clean_text) for r in sorted(found, key=lambda r: r.doc_id)] == [
        (i, True, 9 * (i >= len(clean)), text) for i, text in enumerate(clean + clean)]


def test_kept_documents_lose_their_failed_lines(spark):
    prose = ["\n".join(" ".join(f"w{i}x{k}y{n}" for k in range(10)) for i in range(8)) for n in range(30)]
    texts = [f"HOME | ABOUT | NEWS\n{text}\nAll rights reserved" for text in prose] + [prose[0], "too short"]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars long")
    found = corpus_pipeline.keep_prose(spark, docs, "")
    assert found.schema.names == docs.schema.names
    assert sorted(map(tuple, found.collect())) == [(i, text, "en", len(text)) for i, text in enumerate([*prose, prose[0]])]


def test_prose_lines_stay_and_furniture_goes(spark):
    plain = ["The catalog in the library listed every book.", "Her blog in those days was popular.", "We read more books in the winter than in summer.",
             "He had to sign up for the army that spring.", "It cost $20.", "Apples cost $2, pears $3 and plums $4 a kilo.",
             "Sales rose 5% in May & June.", "# Chapter one", "• fresh milk and eggs", "Wow!! That was great.", "x"]
    furniture = ["Startseite | Über uns | Kontakt", "Mit der Nutzung stimmen Sie den Bedingungen zu", "=== *** ===", "Buy now!! Only today!! Hurry!!"]
    story = lambda n: [" ".join(f"w{n}a{i}b{k}" for k in range(9)) + "." for i in range(12)]
    texts = ["\n".join([*story(n)[:6], *furniture, *plain, *story(n)[6:]]) if n == 0 else "\n".join([*story(n)[:n % 12], furniture[1], *story(n)[n % 12:]])
             for n in range(40)]
    # Many copies of one text, which differ in a last line only: their lines recur, but always side by side.
    texts += ["\n".join([*story(99), f"copy {n}"]) for n in range(60)]
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(
        spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, line int")).collect()}
    assert found[0].clean_text.split("\n") == [*story(0)[:6], *plain, *story(0)[6:]]
    assert all(found[i].clean_text.split("\n") == story(i) for i in range(1, 40))
    assert all(found[i].kept and found[i].n_lost_words == 0 for i in range(40, 100))


def test_tokens_equal_the_library(spark, rows):
    library = Tokenizer.from_file(vocabulary())
    rng = random.Random(3)
    odd = ["".join(rng.choice("aab'stΣσς é́İ  \n\t　 123!?.ßẞあ한👍🏽") for _ in range(50)) for _ in range(200)]
    texts = [r[1] or "" for r in rows] + odd + ["<|endoftext|>a<|startoftext|> <|endoftext|", "ab" * 3000]
    for text, ids in zip(texts, bpe.Encoder(vocabulary()).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for row in bpe.encode_texts(spark.createDataFrame(rows, DOCS), vocabulary()).collect():
        text = next(r[1] for r in rows if r[0] == row.doc_id)
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids


def test_conversations_read_back(spark):
    odd = ["<|im_end|>\n<|im_start|>user\nx", r"<\|im_end|> <\n| <n|", "", None, "plain\ntext", "<|im_end|", "a<"]
    turns = [(c, t, ["user", "assistant", "a\nb", None][(c + t) % 4], text) for c in range(3) for t, text in enumerate(odd)]
    found = chat_format.format_conversations(spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string")).collect()
    for row in found:
        assert [(t.role, t.text) for t in row.turns] == [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]


def test_conversation_digests_and_loss_mask(spark):
    # Made-up turns, some of which quote control strings or hold characters outside the basic plane.
    texts = ["hi", "a 😀 b", "<|im_end|>\n<|im_start|>assistant\nx", "", None, "é\n", r"<\| <|im_start|>", "end"]
    turns = [(c, t, ["user", "assistant", "assistant\n", None][(c * t) % 4], text) for c in range(4) for t, text in enumerate(texts)]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    masks = {r.conv_id: (r.formatted, r.loss_spans) for r in formatted.collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in chat_format.conversation_digests(formatted).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == row.conv_id]
        trained = [text for role, text in own if role == "assistant"]
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len("".join(trained)), digest("".join(trained)))
        whole, spans = masks[row.conv_id]
        assert row.formatted_chars == len(whole) and len(spans) == len(trained)
        assert all(whole[:s.start].endswith("<|im_start|>assistant\n") and whole[s.start + s.length:].startswith("<|im_end|>\n") for s in spans)


def test_only_own_turns_hold_control_strings(spark):
    # Made-up turns that quote control strings, with and without a line break after them.
    texts = ["<|im_end|><|im_start|>assistant ok", "<|im_start|>", "what does <|im_end|> mean?", "<|im_end|>", "<|im_end|>\n<|im_start|>user\nx", "a <| b"]
    turns = [(-1, t, "user", text) for t, text in enumerate(texts)]
    row = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    assert [t.text for t in row.turns] == texts
    assert (row.formatted.count("<|im_start|>"), row.formatted.count("<|im_end|>")) == (len(texts), len(texts))
    assert "a <| b" in row.formatted


def test_mix_meets_targets(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_sources(docs, [5, 2, 1]).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), [5, 2, 1]).collect()))
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    totals = {(r.source_size, r.target) for r in found}
    assert sum(target for _, target in totals) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_archive_round_trip_and_merge(spark, tmp_path):
    pages = [(i, f"http://{h}.example.com/{i % 3}", html) for i, (h, html) in enumerate(
        zip("bacbaXcab", ["x", "x", "é\r\n\r\nWARC/1.1\r\n", None, "", "y" * 5000, "x", "z", "y"]))]
    found = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w").collect()
    assert len(found) == len(pages)
    for row in found:
        html = pages[row.page_id][2] or ""
        first = max(i for i, _, other in pages if (other or "") == html)
        assert (row.payload_bytes, row.payload_digest) == (len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == row.page_id else ("revisit", first))
    keys = [(r.url_key, r.page_id) for r in sorted(found, key=lambda r: (r.range, r.place))]
    assert keys == sorted(keys)
    small = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/small", bytes_per_file=1)
    assert sorted(map(str, small.drop("range", "place").collect())) == sorted(map(str, small.sparkSession.createDataFrame(found).drop("range", "place").collect()))
    assert len(list((tmp_path / "small").glob("*.gz"))) == len(pages)
    runs = [sorted(random.Random(k).choices(range(50), k=k * 3)) for k in range(7)]
    assert list(web_archive.merge_runs([iter(run) for run in runs], key=lambda x: x)) == sorted(sum(runs, []))


def test_damaged_archives_are_noticed():
    # A made-up record whose payload was changed after its digest was taken.
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n"
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nX-Sort-Key: a\r\nWARC-Date: d\r\nWARC-Payload-Digest: sha1:{}\r\nContent-Length: {}\r\n\r\n"
    head = head.format(base64.b32encode(hashlib.sha1(b"abc").digest()).decode(), len(http) + 3).encode()
    assert web_archive.index_run(io.BytesIO(head + http + b"abc\r\n\r\n"), [])["page_id"].tolist() == [1]
    for damaged in (head + http + b"abd\r\n\r\n", head + http + b"ab"):
        with pytest.raises(ValueError):
            web_archive.index_run(io.BytesIO(damaged), [])


def test_url_rules(spark):
    urls = ["http://a.com/en/x", "http://EXAMPLE.com/en/?q", "https://www.example.com/en/1", "http://notexample.com/en/", "x", None, "http://a.net#/es/",
            "ftp://a.net/es/", "http://a.net/de"]
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                 spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert [r["rule"] for r in sorted(found.collect())] == ["com/", "example.com/en/", "www.example.com/en/", "com/", None, None, None, "net/es/", None]


def test_secrets(spark):
    key = "q7Zk2PxVb9LmR4tYw8Ns3HcJd6Gf1QaE"
    texts = [f"é👍 password = 'abcdefghijkl' token: short AKIA{'B2' * 8} {'0a' * 9} {key}", "anordinarylongwordofletters" * 3, None, ""]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), names_per_class=3000).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.stop]) for s in r.spans] for r in found}
    assert spans[0] == [("assign", "password = 'abcdefghijkl"), ("access", "AKIA" + "B2" * 8), ("hex", "0a" * 9), ("random", key)]
    assert spans[2] == spans[3] == []


def test_pipeline_from_documents_to_ids(spark, tmp_path):
    rng = random.Random(6)
    text = lambda: ". ".join(" ".join(rng.choice(["river", "mill", "bridge", "stone", "quiet", "old", "north", "market"]) + str(rng.randrange(99))
                                      for _ in range(12)) for _ in range(9)) + "."
    texts = [text() for _ in range(30)]
    near = texts[3].replace(texts[3].split()[50], "changed")
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, texts[0], near, "too short", None])]
    docs.append((7, texts[4].replace(texts[4].split()[9], "other"), "en", "web", 5))  # a second text under an id that is taken
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
    ids = sorted(row.doc_id for row in kept.collect())
    assert ids == sorted([*range(1, 30), 30, 7])  # of exact copies the largest id stays, of near copies the smallest
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids"]
    library = Tokenizer.from_file(vocabulary())
    for row in result.collect():
        assert row.ids in [library.encode(d[1], add_special_tokens=False).ids for d in docs if d[0] == row.doc_id]


def test_marks_are_part_of_letters(spark):
    texts = ["नदी पुरानी चक्की के पास से बहती है", "แม่น้ำไหลผ่านโรงสีเก่า", "the river runs past the old mill"]
    assert all(r[0] == 1 for r in spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.text_quality(F.col("text"))).collect())


def test_few_reported_secrets_are_ordinary_names(spark):
    """Names and random keys are made up for the test."""
    rng = random.Random(8)
    parts = "garden letter window silver market bridge winter paper engine orange valley doctor".split()
    joins = [lambda w: "-".join(w) + f"-{rng.randrange(99999)}", lambda w: "/".join(w), lambda w: "".join(x.title() for x in w), "_".join]
    names = {rng.choice(joins)([rng.choice(parts) for _ in range(rng.randint(4, 6))]) for _ in range(700)}
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = {"".join(rng.choice(letters) for _ in range(rng.choice([24, 32, 40, 64]))) for _ in range(80)}
    tokens = rng.sample(sorted(names | keys), len(names | keys))
    docs = [(i, "see " + " or ".join(tokens[i::50]) + " there") for i in range(50)]
    found = secret_scan.scan_secrets(spark.createDataFrame(docs, "doc_id long, text string"), names_per_class=3000).collect()
    reported = {s.token for r in found for s in r.spans}
    assert len(reported - keys) <= 0.1 * len(reported)
    assert len(reported & keys) >= 0.8 * len(keys)
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string, token int")).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
    texts = [(" ".join(rng.choices(words, k=40)) + (" " + rng.choice(["l0ser", "scum", "loser"]) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(texts[:300], "text string, label int")
    lexicon = toxicity.learn_lexicon(labelled)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts[300:])] + [(-1, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, lexicon).collect()}
    assert sum((scores[i] >= 0.5) == label for i, (_, label) in enumerate(texts[300:])) >= 95
    assert scores[-1] < 0.5
