"""The corpus operators against brute force and round trips, on small rows made up for the tests."""

import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingscope.llm import (
    components,
    decontamination,
    html_text,
    licenses,
    line_windows,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    tokens,
    warc,
)

DOCUMENT = "doc_id long, text string, bits string, `list` string, n int, label string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, blanks, repeats, a repeated id, a long text, and columns named like internal ones."""
    long_text = prose(1, 30_000)
    near = prose(2, 400)
    texts = [
        (1, None), (2, ""), (3, " \t\n "), (4, near), (5, near + " end"), (6, near), (6, near), (7, long_text), (8, "one"),
        (None, prose(3, 80)), (9, "Released under the MIT License.\n" + prose(4, 70)), (9, "x y z\n" * 60), (10, "É ñ 'S  tab\t\tend "),
    ]
    return spark.createDataFrame([(i, t, "b", "l", 1, None) for i, t in texts], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_every_operator_takes_empty_tables(spark, no_documents):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    for result in (
        simhash.near_duplicates(no_documents), quality.assess(no_documents), quality.keep_good(no_documents),
        line_windows.remove_repeated_lines(no_documents), packing.pack_documents(no_documents), token_files.encode_documents(no_documents),
        licenses.scan_licenses(no_documents), decontamination.find_leaks(no_documents, benchmark), sharding.place(no_documents, "doc_id", ["a"]),
        warc.archive_pages(pages), html_text.page_texts(pages),
    ):
        assert result.count() == 0


def test_position_triples_cover_any_four_positions():
    triples = [set(triple) for triple in simhash.position_triples()]
    assert len(triples) == 20
    assert all(any(triple <= set(four) for triple in triples) for four in combinations(range(8), 4))


def test_components_match_brute_force(spark):
    rng = random.Random(4)
    edges = [(rng.randint(0, 150), rng.randint(0, 150)) for _ in range(110)] + [(500 + n, 501 + n) for n in range(40)]
    root = {node: node for edge in edges for node in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = {row["node"]: row["root"] for row in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {node: low for node, low in root.items() if node != low}


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_fingerprint_links_connect_like_all_pairs(spark, block_rows):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    bits = {seed ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for seed in seeds for _ in range(12)}
    bits = [b - (1 << 64) if b >> 63 else b for b in bits]
    near = [(a, b) for a, b in combinations(bits, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits long"), 4, block_rows)
    connected = lambda edges: sorted(map(tuple, components.connected_components(edges).collect()))
    assert connected(links) == connected(spark.createDataFrame(near, "a long, b long"))


def test_near_duplicates_of_odd_rows(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == 13
    component = {row["doc_id"]: row["component_id"] for row in rows if row["doc_id"] not in (9, None)}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 10: 10}
    assert {row["fingerprint"] for row in rows if row["doc_id"] in (1, 2, 3)} == {"0" * 16}
    kept = simhash.keep_one_per_component(odd_documents)
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 1, 4, 7, 8, 9, 9, 10]


def test_quality_measures_match_brute_force(odd_documents):
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")

    def measures(text):
        found = words(text)
        windows = [tuple(found[at : at + 3]) for at in range(len(found) - 2)]
        counts = Counter(windows)
        covered = {at + step for at, window in enumerate(windows) if counts[window] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    texts = odd_documents.collect()
    expected = Counter((row["doc_id"], *measures(row["text"])) for row in texts)
    assert Counter(tuple(row)[:6] for row in quality.assess(odd_documents).collect()) == expected


def test_rule_order_does_not_change_the_verdict(odd_documents):
    rules = quality.BASE_RULES + quality.STYLE_RULES
    verdicts = [
        sorted(row["doc_id"] or 0 for row in odd_documents.where(quality.first_failure(F.coalesce("text", F.lit("")), list(order)).isNull()).collect())
        for order in (rules, rules[::-1])
    ]
    assert verdicts[0] == verdicts[1] == sorted(row["doc_id"] or 0 for row in quality.keep_good(odd_documents).collect())


def test_repeated_line_windows_go_after_their_first_occurrence(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    texts = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\r"), (3, passage), (4, "first line\nsecond line"), (5, None), (6, "x\nx\nx\nx"), (7, "\n\n\n\n\n\n"), (None, "q")]
    frame = spark.createDataFrame([(*row, "kept") for row in texts], "doc_id long, text string, places string")
    found = {row["doc_id"]: (row["text"], row["n_removed_lines"], row["places"]) for row in line_windows.remove_repeated_lines(frame).collect()}
    assert found == {
        1: (texts[0][1], 0, "kept"), 2: ("c", 4, "kept"), 3: ("", 4, "kept"), 4: (texts[3][1], 0, "kept"), 5: (None, 0, "kept"),
        6: ("x", 3, "kept"), 7: (texts[6][1], 0, "kept"), None: ("q", 0, "kept"),
    }


def test_repeated_passages_on_one_or_two_lines_go(spark):
    sentences = [prose(seed, 9).capitalize() + "." for seed in range(20, 28)]
    paragraph, unmarked = " ".join(sentences), prose(30, 60)
    two_lines = f"{prose(31, 26)}\n{prose(32, 26)}"
    texts = [
        (1, f"a\n{paragraph}\nb"), (2, f"c\n{paragraph}\nd"), (3, paragraph), (4, f"New words. {paragraph} More words."),
        (5, unmarked), (6, f"e\n{unmarked}"), (7, two_lines), (8, two_lines), (9, " ".join(sentences[:2]) + " " + prose(33, 40)),
        *((number, f"{prose(number, 20)}. Yes. I see. Thank you. {prose(number + 50, 20)}.") for number in (10, 11)),
    ]
    found = line_windows.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = {row["doc_id"]: (row["text"], row["n_removed_lines"]) for row in found}
    whole = {number: (text, 0) for number, text in texts if number in (1, 5, 7, 9, 10, 11)}
    assert left == {**whole, 2: ("c\nd", 1), 3: ("", 1), 4: ("New words. More words.", 1), 6: ("e", 1), 8: ("", 2)}


def test_repeated_windows_match_brute_force(spark):
    """Every window that an earlier document or place holds is covered, however the columns are named."""
    rng = random.Random(13)
    lines = [prose(seed, rng.choice([2, 9, 30])) for seed in range(300, 312)] + ["", "  ", "a"]
    texts = [(n, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9)))) for n in range(60)]
    first, covered = {}, {}
    for doc_id, text in texts:
        pieces = [piece.strip(" \t\r") for line in text.split("\n") for piece in line_windows.line_pieces(line)]
        for at in range(len(pieces) - 2):
            window = tuple(pieces[at : at + 3])
            if any(window) and first.setdefault(window, (doc_id, at)) != (doc_id, at):
                covered.setdefault(doc_id, set()).update(range(at, at + 3))
    frame = spark.createDataFrame([(n, text, "i", "r", "c", 1) for n, text in texts], "doc_id long, text string, _id string, row string, cut string, text_hash int")
    assert {row["doc_id"]: set(row["places"]) for row in line_windows.repeated_places(frame).collect()} == covered
    kept = line_windows.remove_repeated_lines(frame)
    assert kept.columns == [*frame.columns, "n_removed_lines"] and {tuple(row)[2:6] for row in kept.collect()} == {("i", "r", "c", 1)}


def test_pieces_give_back_their_line():
    rng = random.Random(12)
    for _ in range(2_000):
        line = "".join(rng.choice(["a", "word ", ". ", "? ", '." ', "  ", "\t", "\r", "\u3000", "\u8a9e", "\u3002", "x" * 30]) for _ in range(rng.randint(0, 80)))
        assert "".join(line_windows.line_pieces(line)) == line


def test_encoder_agrees_with_the_tokenizer():
    encoder, tokenizer = tokens.TextEncoder(tokens.tokenizer_path(), kept_words=100), Tokenizer.from_file(tokens.tokenizer_path())
    assert np.frombuffer(encoder.encode("a<|endoftext|>"), "<u4").tolist() == [64, 50256, 0]
    rng = random.Random(6)
    pieces = [*" \n\t\x00　\x1cab'é1!.ñ,", "'s", " the", "  ", "<|endoftext|>", "\U0001f600", "word ", "Ünd. "]
    for _ in range(3_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_packing_places_every_length_without_gaps():
    rng = random.Random(7)
    for _ in range(200):
        size, counts = rng.choice([8, 20, 2048]), Counter()
        for _ in range(rng.randint(1, 50)):
            counts[rng.randint(1, size)] += rng.choice([1, 2, 7, 50])
        placed, sequences = Counter(), {}
        for run in packing.pack_lengths(dict(counts), size):
            placed[run.length] += run.sequences * run.each
            for sequence in range(run.first_sequence, run.first_sequence + run.sequences):
                sequences.setdefault(sequence, []).extend((run.offset + k * run.length, run.length) for k in range(run.each))
        assert placed == counts
        for places in sequences.values():
            ends = [0, *(offset + length for offset, length in sorted(places))]
            assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= size


def test_reduction_is_optimal_on_small_instances():
    """Fixing dominating sets never costs a sequence."""

    def fewest(left, size):
        if not left:
            return 0
        longest, rest, best = left[0], left[1:], math.inf
        for n in range(len(rest) + 1):
            for others in combinations(range(len(rest)), n):
                if longest + sum(rest[k] for k in others) <= size:
                    best = min(best, 1 + fewest([length for k, length in enumerate(rest) if k not in others], size))
        return best

    rng = random.Random(8)
    for _ in range(60):
        lengths = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 7))), reverse=True)
        packer = packing.Packer(dict(Counter(lengths)), 12)
        packer.reduce()
        left = sorted(Counter(packer.left).elements(), reverse=True)
        assert packer.sequences + fewest(left, 12) == fewest(lengths, 12), lengths


def test_packed_pieces_hold_whole_documents(odd_documents):
    rows = packing.pack_documents(odd_documents).collect()
    encoder = tokens.TextEncoder(tokens.tokenizer_path())
    expected = Counter((row["doc_id"], encoder.encode(row["text"])) for row in odd_documents.collect())
    assert sum(row["length"] for row in rows) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    long_pieces = sorted((row for row in rows if row["doc_id"] == 7), key=lambda row: row["piece"])
    assert (7, b"".join(bytes(row["ids"]) for row in long_pieces)) in expected
    assert all(row["length"] == 2048 for row in long_pieces[1:])


def test_token_files_give_any_token(odd_documents):
    ids = np.random.default_rng(9).choice([0, 255, 256, 70_000, 2**31], 5_000).astype("<u4")
    file = token_files.TokenFile(b"".join(token_files.encode_file([3, None], [2_000, 3_000], ids)))
    assert [file.token(at) for at in range(5_000)] == ids.tolist()
    assert (file.tokens(777, 2_222) == ids[777:2_222]).all() and (file.document(1) == ids[2_000:]).all() and file.doc_ids == [3, None]

    encoder = tokens.TextEncoder(tokens.tokenizer_path())
    expected = Counter((row["doc_id"], zlib.crc32(encoder.encode(row["text"]))) for row in odd_documents.collect())
    rows = token_files.encode_documents(odd_documents, file_ids=500).orderBy("start").collect()
    assert Counter((row["doc_id"], row["ids_crc32"]) for row in rows) == expected
    assert [row["start"] for row in rows] == [0, *np.cumsum([row["n_tokens"] for row in rows])[:-1].tolist()]
    order = [-math.inf if row["doc_id"] is None else row["doc_id"] for row in rows]
    assert order == sorted(order)


def test_archives_reject_records_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(1, "u v", "a" * 200), (2, None, "a" * 200), (3, "x", None), (4, "x", inner * 3), (None, "q", "a" * 200), (5, "", "é" * 60), (6, "", "é" * 60), (7, "s", "short"), (8, "s", "short")]
    found = {row["page_id"]: tuple(row)[1:] for row in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    payload = {page: (html or "").encode() for page, _, html in rows}
    revisits = {2: 1, 6: 5}
    assert found == {
        page: (len(data), hashlib.sha256(data).hexdigest(), "revisit" if page in revisits else "response", revisits.get(page))
        for page, data in payload.items()
    }


def crawl_record(version: str, kind: str, url: str, block: bytes, content_type: str) -> bytes:
    head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{url}>\r\nWARC-Target-URI: {url}\r\nContent-Type: {content_type}\r\n"
    return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("version", ["1.0", "1.1"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_archives_of_other_writers(spark, tmp_path, version, pack):
    """Made-up crawl files: a header record, then pages, one of which holds an archive itself."""
    inner = gzip.compress(b"WARC/1.0\r\nno record") + crawl_record("1.0", "response", "inner", b"x" * 9, "text/plain")
    noise = random.Random(13).randbytes(3_000_000)
    payloads = {"a": b"", "b": b"<p>text</p>" * 50, "c": inner, "d": noise, "e": b"\r\n\r\n" * 9}
    records = [crawl_record(version, "warcinfo", "info", b"software: none\r\n", "application/warc-fields")]
    records += [crawl_record(version, "response", url, b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + payload, "application/http; msgtype=response") for url, payload in payloads.items()]
    name = "crawl.warc" + ".gz" * (pack is gzip.compress)
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    rows = warc.with_payload_digests(warc.read_index(spark, str(tmp_path), range_bytes=200_000)).collect()
    found = {row["url"]: (row["read_digest"], row["payload_bytes"]) for row in rows}
    payloads["info"] = b"software: none\r\n"
    assert len(rows) == 6 and found == {url: (hashlib.sha256(payload).hexdigest(), len(payload)) for url, payload in payloads.items()}
    (tmp_path / name).write_bytes(b"".join(map(pack, records))[:-5])
    with pytest.raises(ValueError, match="records end"):
        warc.read_index(spark, str(tmp_path))


def test_archives_keep_records_after_long_addresses(spark, scratch):
    rows = [(1, "a", "one"), (2, "data:," + "x" * 200_000, "two"), (3, "b", "three")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch}/whole")
    assert sorted(row["page_id"] for row in warc.read_index(spark, f"{scratch}/whole").collect()) == [1, 2, 3]
    spark.createDataFrame([("WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 90\r\n\r\ncut off",)], "value string").coalesce(1).write.text(f"{scratch}/broken")
    with pytest.raises(ValueError, match="records end at byte"):
        warc.read_index(spark, f"{scratch}/broken")


def test_page_text_of_cells_that_span():
    html = """<table><tr><th rowspan=2>name<th colspan=2>price<th>note<tr><th>new<th>used<th>x
<tr><td>lamp<td>10<td>4<td>ok<tr><td colspan=3>nothing else<td>end</table>"""
    assert html_text.page_text(html) == "\n".join(["name  price      note", "      new  used  x", "lamp  10   4     ok", "nothing else     end"])
    groups = "<table><thead><tr><th rowspan=0>a<th>b<tbody><tr><td>c<td>d</table>"
    assert html_text.page_text(groups) == "a  b\nc  d"
    stairs = "<table>" + "<tr><td rowspan=65534 colspan=1000>a" * 5_000 + "</table>"
    assert html_text.page_text(stairs).split() == ["a"] * 5_000


def test_page_text_keeps_spacing_in_blocks_of_preformatted_text():
    assert html_text.page_text("<pre><div>if x:</div><div>    y  =  1</div></pre><p>a  b") == "if x:\n    y  =  1\n\na b"


def test_page_text_of_buttons_list_numbers_and_visible_parts():
    assert html_text.page_text("<button>Buy</button><button>Sell</button>") == "Buy Sell"
    assert html_text.page_text("<fieldset><legend>Size</legend>large</fieldset>") == "Size\nlarge"
    assert html_text.page_text("<ol start=3><li>c<li>d<li value=9>i<li>j</ol>") == "3. c\n4. d\n9. i\n10. j"
    hidden = "<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no<p style='visibility:visible'>also</div><div style='display:none'>no<b style='visibility:visible'>no</b></div>"
    assert html_text.page_text(hidden) == "yes\n\nalso"


def test_page_text_layout():
    html = """<title>no</title>intro <b>bold</b><p>one<p>two<br>three<ul><li>a<li>b<ol><li>x<li>y</ol></ul>
    <table><tr><th>Name<th>Qty<tr><td>apple<td>3</table><div hidden>no</div><p style="display: none">no</p><pre> a\n   b</pre>R&amp;D<script>no</script>"""
    assert html_text.page_text(html) == (
        "intro bold\n\none\n\ntwo\nthree\n\n- a\n- b\n  1. x\n  2. y\n\nName   Qty\napple  3\n\n a\n   b\n\nR&D"
    )
    assert html_text.page_text(None) == "" and html_text.page_text("<div>" * 5_000 + "deep") == "deep"
    assert html_text.page_text("</p></td>a < b") == "a < b"


def test_head_ends_without_its_end_tag():
    for page in ("<head><title>T</title><p>Hello", "<html><head><meta charset=x>\n<title>T</title>\n Hello", "<head><style>s</style><b>Hello</b>", "<head><title>T</title></head><body>Hello"):
        assert html_text.page_text(page) == "Hello"


def test_drawings_formulas_and_text_areas_are_read():
    html = """<p>a <svg><title>no</title><desc>no</desc><defs><text>no</text></defs><text>left</text><text>right</text></svg> b</p>
    <p><math><semantics><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>no</annotation></semantics></math></p><textarea>one\ntwo</textarea>"""
    assert html_text.page_text(html) == "a left right b\n\n1 2\n\none\ntwo"


def test_licences_by_phrase_and_by_template(spark):
    texts = [
        (1, "Under THE mit-License, cc by nc. Under the MIT license"), (2, "underé the mit license"), (3, None), (None, "x Apache License, Version 2.0"),
        (4, "This work is licensed under the GNU General Public License, version 3."), (5, "the general public of version 3"),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    found = {row["doc_id"]: tuple(row)[1:7] for row in rows}
    assert found == {
        1: (11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit"), 2: (4, 0, None, None, "", ""), 3: (0, 0, None, None, "", ""),
        None: (6, 1, 1, 1, "apache-2", "apache-2"), 4: (12, 0, None, None, "", "gpl-3"), 5: (6, 0, None, None, "", ""),
    }


def test_published_gpl_notices_are_told_apart(spark):
    notice = "This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU General Public License {}"
    published = "as published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version."
    texts = [
        (1, notice.format(":", published.format(3))), (2, notice.format(";", published.format(2))),
        (3, notice.format(";", "version 2 as published by the Free Software Foundation.")), (4, notice.format(";", "of some kind")),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["labels"] for row in rows} == {1: "gpl-3", 2: "gpl-2", 3: "gpl-2", 4: ""}


def test_reworded_benchmark_items_are_found(spark):
    items = [(n, prose(100 + n, 20 + n)) for n in range(30)] + [(None, "x"), (99, None), (98, "")]
    rng = random.Random(10)
    rows, leaked = [(None, None), (-1, "")], set()
    for n in range(200):
        text = prose(1_000 + n, 150).split()
        if n % 5 == 0:
            item, words = items[n % 30][0], items[n % 30][1].split()
            words = [word if rng.random() > 0.1 else "other" for word in words]
            text[70:70] = words
            leaked.add((n, item))
        rows.append((n, " ".join(text)))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(row["doc_id"], row["item_id"]) for row in found.collect()}
    assert len(found & leaked) >= 0.95 * len(leaked) and not found - leaked


def test_passage_products_match_dense_matrices():
    rng = np.random.default_rng(12)
    rarity, right = np.array([0, *rng.random(19)]), rng.standard_normal((20, 5)).astype(np.float32)
    passage, words = np.sort(rng.integers(0, 9, 200)), rng.integers(0, 20, 200)
    words[passage == 4] = 0  # a passage without any known word
    rows = np.zeros((9, 20))
    np.add.at(rows, (passage, words), rarity[words])
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    assert np.allclose(decontamination.gram_product(passage, words, rarity, right), rows.T @ (rows @ right), atol=1e-4)


def test_benchmark_blocks_find_the_same_items(spark):
    items = spark.createDataFrame([(n, prose(200 + n, 30)) for n in range(12)], "item_id long, text string")
    texts = [(n, f"{prose(2_000 + n, 90)} {prose(200 + n % 12, 30)} {prose(3_000 + n, 90)}") for n in range(24)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    for block_items in (4, 1_000):
        found = decontamination.find_leaks(documents, items, block_items).collect()
        assert sorted((row["doc_id"], row["item_id"]) for row in found) == [(n, n % 12) for n in range(24)]


def test_longest_common_subsequence_matches_brute_force():
    rng = random.Random(11)
    for _ in range(200):
        a, b = ([rng.randint(1, 5) for _ in range(rng.randint(1, 12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *_next_row(row, x, b)]
        assert decontamination.in_order(a, decontamination.word_places(np.array(b)), len(b)) == row[-1]


def _next_row(before, x, b):
    row = [0]
    for at, y in enumerate(b):
        row.append(before[at] + 1 if x == y else max(before[at + 1], row[-1]))
    return row[1:]


def test_slots_are_shared_evenly_and_mostly_stay(spark):
    names = [f"s{n}" for n in range(10)]
    owners = sharding.slot_owners(names, 1_009)
    assert max(Counter(owners).values()) - min(Counter(owners).values()) <= 1
    fewer = sharding.slot_owners(names[:-1], 1_009)
    assert sum(a != b for a, b in zip(owners, fewer) if a != 9) < 0.2 * 1_009
    rows = spark.createDataFrame([(n if n % 3 else None, n, "old") for n in range(600)], "key long, n int, shard string")
    placed = sharding.place(rows, "key", names, 1_009)
    assert placed.columns == ["key", "n", "slot", "shard"] and placed.count() == 600
    assert placed.where("key IS NULL").select("shard").distinct().count() > 5
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 1_000)


def test_shards_hold_whole_documents(spark, scratch):
    rows = [(n or None, f"text {n}", "en", "s", 6) for n in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    sharded = sharding.run_shard_placement(spark, scratch)
    assert sharded.columns == [*documents.columns, "slot", "shard"]
    assert Counter(tuple(row)[:5] for row in sharded.collect()) == Counter(rows)


def test_notices_of_related_licences_are_told_apart(spark):
    free = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    attribution = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    isc = "Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    texts = {
        "lgpl-2.1": free.format("library", "Lesser", "2.1"), "lgpl-3": free.format("program", "Lesser", 3), "agpl-3": free.format("program", "Affero", 3),
        "cc-by": attribution.format(""), "cc-by-nc": attribution.format("-NonCommercial"), "cc-by-sa": attribution.format("-ShareAlike"),
        "isc": isc.format("/or"), "": "Copying this software for any purpose needs permission; the fee is stated above.",
    }
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["labels"] for row in rows} == dict(enumerate(texts))
