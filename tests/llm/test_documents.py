from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlift.llm import fingerprints, mixing, packing, personal_data, web_archives
from tests.llm.corpus import documents, odd_rows, prose, shingles, similarity


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    rows = [(k, t) for k, (_, t) in enumerate(odd_rows())]
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    ids = {k: [*encode(t or "", add_special_tokens=False).ids, 2] for k, t in rows}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(spark, rows)).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length == len(r.tokens)
        found[r.doc_id].append((r.start, r.tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: [x for _, part in sorted(v) for x in part] for k, v in found.items()} == ids
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0  # full, so without padding
    some = packing.pack_documents(documents(spark, rows), with_tokens=False).collect()
    r = max(some, key=lambda r: r.length)
    assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())


def test_ids_of_word_parts_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    texts = ["".join(chr(c) + "x" * (c % 2) for c in range(at, min(at + 50, 0xD800))) for at in range(1, 0xD800, 50)]
    texts += [f"{a}{chr(c)}{b}" for c in range(1, 0x250) for a, b in (("Ab1", "s"), ("'", "'S"), ("e", "\u0301x"))]
    texts += ["It's THEY'LL o'd 'tis x'y's", "12.5%", "e\u0301te\u0301 ÉTÉ ΣΑΣ İstanbul", "\U0001f600a \U0001f468\u200d\U0001f469", "a<|endoftext|>b <|startoftext|>", "", "a" * 3000, None]
    plain = Tokenizer.from_file(path)
    ids, firsts = packing.WordTokenizer(path, cached_parts=1000).encode(pa.array(texts))
    for text, a, b in zip(texts, firsts[:-1], firsts[1:]):
        assert ids[a:b].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2], text


@pytest.mark.parametrize("lengths", [[3000, 3000], [5] * 3, [1025] * 50, [700] * 9 + [4096], [1], [9000, 17]])
def test_groups_of_equal_lengths_are_packed_whole(lengths):
    packed = packing.pack(np.array(lengths))
    covered = sorted((d, t) for d, s, n in zip(packed["doc"], packed["start"], packed["length"]) for t in range(s, s + n))
    assert covered == [(d, t) for d, n in enumerate(lengths) for t in range(n)]
    filled = np.bincount(packed["sequence"], packed["length"])
    assert (filled[packed["sequence"]] == packed["context"]).all()


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        luhn = sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
        return {"email": True, "ip": kind != "ip" or max(map(int, value.split("."))) < 256, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PERSONAL.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{list(PERSONAL)[k]}:{a}:{b}" for a, k, b in sorted(found))


def without_spans(text, spans):
    """``text`` with the kind in brackets for each span, and one pair of brackets for spans that overlap."""
    out, at = "", 0
    for kind, start, stop in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= at:
            out += text[at : int(start)] + f"[{kind}]"
        at = max(at, int(stop))
    return out + text[at:]


def test_personal_data_by_form(spark):
    """Addresses and numbers here are made up for the test."""
    texts = [
        "a@b.com%c@d.org x@y 1.2.3.4.5.6.7.8 999.1.1.1 +1 (755) 555-9729. 4111-1111 1111 1111 \U0001f600 é m@x.de.",
        "+12345678901234567890 0001.002.003.255 4111111111111112",
        "9" * 30_000,
        "a" * 30_000 + "@",
    ]
    rows = [*odd_rows(), *((50 + k, t) for k, t in enumerate(texts))]
    got = personal_data.personal_data_report(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.spans) for r in got) == sorted((str(i), plain_spans(t)) for i, t in rows)
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in got)
    for r in got:
        kinds = [span.split(":")[0] for span in r.spans.split(",")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]
    assert sorted((str(r.doc_id), r.clean_text) for r in got) == sorted((str(i), without_spans(t or "", plain_spans(t))) for i, t in rows)


def test_names_that_reveal_an_address_are_replaced(spark):
    """A made-up person: the name never occurs without the address, the other words do."""
    rows = [(k, f"{w} please ask Quillon at quillon@x.example about {w}") for k, w in enumerate("roses lamps chairs".split())]
    rows += [(10 + k, f"please ask about the {k} roses at home") for k in range(30)]
    docs = documents(spark, rows)
    clean = {r.doc_id: r.clean_text for r in personal_data.personal_data_report(docs).collect()}
    assert clean[0] == "roses please ask [term] at [email] about roses"
    assert clean[10] == rows[3][1]


@pytest.mark.parametrize("sent_rows", [0, 1000])
def test_copies_of_a_text_do_not_hide_a_revealing_name(spark, monkeypatch, sent_rows):
    """A made-up person, whose three texts have five copies each."""
    monkeypatch.setattr(personal_data, "SENT_ROWS", sent_rows)
    rows = [(5 * k + c, f"{w} please ask Quillon at quillon@x.example about {w}") for k, w in enumerate("roses lamps chairs".split()) for c in range(5)]
    rows += [(100 + k, f"please ask about the {k} roses at home") for k in range(30)]
    found = {r.doc_id: {s.value for s in r.found} for r in personal_data.personal_data(documents(spark, rows)).collect()}
    assert all(found[k] == {"quillon", "quillon@x.example"} for k in range(15))
    assert not any(found[k] for k in range(100, 130))


def test_revealing_names_are_found_in_every_text(spark):
    """A made-up person, whose name also stands far from the address and in a text without it."""
    far = " ".join(["we sell them"] * 400)
    rows = [(k, f"{w} please ask Quillon at quillon@x.example about {w} {far} Quillon") for k, w in enumerate("roses lamps chairs".split())]
    rows += [(9, "Nobody but QUILLON knows")] + [(10 + k, f"please ask about the {k} roses at home, we sell them") for k in range(90)]
    found = {r.doc_id: r.found for r in personal_data.personal_data(documents(spark, rows)).collect()}
    for k, text in rows:
        names = [(m.start(), m.end()) for m in re.finditer("quillon", text.lower())]
        assert [(s.start, s.stop) for s in found[k] if s.value == "quillon"] == names
        assert {s.value for s in found[k]} <= {"quillon", "quillon@x.example"}


def test_fingerprints_estimate_similarity(spark):
    rows = [(k, t) for k, (_, t) in enumerate(odd_rows())] + [(100 + k, " ".join(prose(1, 100 + 10 * k))) for k in range(20)]
    got = {r.doc_id: r for r in fingerprints.fingerprint_report(documents(spark, rows), runs=3).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = fingerprints.spliced(text or "", after or "")
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(got[i].near_edited - similarity(shingles(text), shingles(edited))) < 0.12
        assert abs(got[i].near_next - similarity(shingles(text), shingles(after))) < 0.12
    assert fingerprints.fingerprint_report(documents(spark, rows).limit(0)).count() == 0


def test_repeated_and_missing_ids_are_fingerprinted(spark):
    assert fingerprints.fingerprint_report(documents(spark, odd_rows()), runs=4).count() == len(odd_rows())


def test_archives_return_every_page(spark):
    rows = [(1, "u", "same"), (2, None, "same"), (3, "u\r\nx", None), (4, "u", ""), (5, "u", "é" * 90_000), (None, "u", "same"), (6, "u", "a\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    got = {r.page_id: r for r in web_archives.archive_pages(pages).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: 2, 6: None}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload) and got[i].payload_digest == web_archives.payload_digest(payload)
        assert got[i].payload == (payload if got[i].record_type == "response" else None)


@pytest.mark.parametrize("payload", [b"abxd", b"abc"])
def test_damaged_payloads_are_not_read(spark, tmp_path, payload):
    """A record damaged on purpose: its headers belong to another payload."""
    good = web_archives.record(1, "u", b"abcd", web_archives.payload_digest(b"abcd"), None)
    for name, data in (("good", good), ("damaged", good.replace(b"abcd", payload))):
        member = web_archives.gzip_member(data)
        (tmp_path / name).write_bytes(member)
        index = spark.createDataFrame([(f"file://{tmp_path}/{name}", 0, len(member), "", "response", "")], web_archives.INDEX)
        if name == "good":
            assert web_archives.read_records(index).first().payload == b"abcd"
        else:
            with pytest.raises(Exception, match="damaged payload"):
                web_archives.read_records(index).collect()


def test_archives_keep_their_index(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", f"page {k}") for k in range(20)], "page_id bigint, url string, html string")
    written = web_archives.write_archives(web_archives.with_originals(pages), f"file://{tmp_path}/streams")
    web_archives.normalise_archives(written, f"file://{tmp_path}/records")
    later = web_archives.read_records(spark.read.parquet(f"{tmp_path}/records/index").where("record_id = '<urn:page:7>'"))
    assert [r.payload for r in later.collect()] == [b"page 7"]


def test_archives_are_spread_over_tasks(spark, tmp_path):
    rows = [(k, "u", f"page {k % 30}", k) for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, path int").repartition(8)
    written = web_archives.write_archives(web_archives.with_originals(pages), f"file://{tmp_path}/streams")
    index = web_archives.normalise_archives(written, f"file://{tmp_path}/records")
    archives = index.select("path").distinct().count()
    assert archives == written.count() > 2
    assert len([f for f in os.listdir(tmp_path / "records" / "index") if f.startswith("part-")]) > archives / 3
    assert web_archives.read_records(index).select(F.spark_partition_id()).distinct().count() > archives / 3


def test_every_record_has_a_date(spark):
    head = web_archives.record(1, "u", b"x", "digest", None).split(web_archives.END)[0]
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", web_archives.header_fields(head)["warc-date"])


def test_no_pages_give_no_records(spark):
    assert web_archives.archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10, 1), ("a", "x", "2", 100, 1), ("a", "y", "1", 100, 1), ("b", "x", "1", 30, 1)], "form string, lang string, source string, tokens bigint, n_docs bigint")
    got = mixing.shared_budgets(leaves, mixing.LEVELS, {"a": 1, "b": 1, "a/x": 3}, F.lit(120.0), 1)
    budgets = {(r.form, r.lang, r.source): r.budget for r in got.collect()}
    # b can't use its half of 120, so a gets 90; x gets three quarters, and its first source fills up at 10.
    assert {k: round(v, 6) for k, v in budgets.items()} == {("a", "x", "1"): 10, ("a", "x", "2"): 57.5, ("a", "y", "1"): 22.5, ("b", "x", "1"): 30}


@pytest.mark.parametrize("run_documents", [7, 10_000])
def test_each_leaf_takes_its_budget_to_within_a_document(spark, monkeypatch, run_documents):
    monkeypatch.setattr(mixing, "RUN_DOCUMENTS", run_documents)
    docs = documents(spark, [(k, " ".join(prose(k, 5 + k % 200))) for k in range(400)])
    rows = mixing.mixed_documents(docs, {"short": 1, "medium": 2}, 1.5).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r.form] += r.copies * r.tokens
    total = sum(r.tokens for r in rows)
    assert len(rows) == 400 and 1.5 * total <= sum(taken.values()) <= 1.5 * total + 205 * 8
    assert mixing.mixed_documents(documents(spark, odd_rows())).count() == len(odd_rows())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
