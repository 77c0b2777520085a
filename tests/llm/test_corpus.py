"""Corpus operators against plain versions, on small rows made up for the tests."""

import functools
import hashlib
import os
import random
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tablekit.llm import fingerprints, hashing, language_id, main_text, packing, passages, private_data, quality_model, rule_ledger, simhash, tokens
from tablekit.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string"


def prose(seed: int, n: int, stem: str = "w") -> str:
    rng = random.Random(seed)
    return " ".join(f"{stem}{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Nulls, blanks, copies, near copies, shared passages, one long text and odd characters."""
    shared = prose(1, 70)
    base = prose(2, 200)
    return [
        None, "", "  \n\t ", "one", "a b c", base, base, base.replace("w1", "v1", 1), f"{prose(3, 40)} {shared} {prose(4, 30)}",
        f"{prose(5, 20)}\n{shared} {prose(6, 60)}", " ".join(["again"] * 120), prose(7, 20000), "É ß 漢字   x\x1cy " * 9, shared,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, None, None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(14)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(1, "u", "<nav>x</nav><article><p>A &amp; b</p></article>"), (2, None, None), (3, "u", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_of_several_columns(spark, texts):
    rows = [(i, text, text, texts[i - 1]) for i, text in enumerate(texts)]
    found = fingerprints.compared_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, same string, before string"), "text", ["same", "before"])
    for r in found.collect():
        codes, before = map(fingerprints.bin_codes, (r["text"], r["before"]))
        assert r["fingerprint"] == r["same_fingerprint"] == fingerprints.packed(codes) and r["same_likeness"] == 1
        assert r["before_fingerprint"] == fingerprints.packed(before) and r["before_likeness"] == fingerprints.likeness(codes, before)


def test_empty_bins_copy_the_first_filled_one_of_their_order():
    for n in (1, 3, 40, 400, 5000):
        text = " ".join(f"w{i}" for i in range(n))
        hashes = hashing.shingle_hashes(hashing.word_hashes(hashing.split_words(text)), fingerprints.SHINGLE)
        least = {}
        for h in sorted(hashes.tolist()):
            least.setdefault(h >> 55, h)
        full = [least[min(least, key=lambda at: fingerprints._BORROW[b, at])] if b not in least else least[b] for b in range(fingerprints.BINS)]
        expected = hashing.mixed(np.array(full, np.uint64) + fingerprints._OWN) & np.uint64(15)
        assert fingerprints.bin_codes(text).tolist() == expected.tolist(), n


def test_large_ids_beside_missing_ones(spark, tmp_path):
    rows = [(2**60 + 1, "some words of a text", "en", 1, 0.5), (None, "more words", "de", 0, 0.5), (2**60 + 1, "the id comes again", None, 1, 0.5), (7, None, "en", 0, 0.5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, label int, rate double").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, 1, 0), (2**60 + 1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(r[0], "u", r[1]) for r in rows], "page_id long, url string, html string").coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    for report in (
        main_text.page_texts, simhash.simhash_groups, quality_model.document_quality, rule_ledger.document_rules, passages.repeated_passages,
        tokens.encoded_documents, language_id.document_languages, packing.packed_documents, private_data.personal_data_spans,
    ):
        assert Counter(r[0] for r in report(spark, str(tmp_path)).collect()) == Counter(r[0] for r in rows), report.__name__


def test_likeness_estimates_jaccard_similarity():
    words = prose(8, 1200).split()
    other = words[:900] + prose(9, 300, "x").split()
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (words, other)]
    truth = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert abs(fingerprints.likeness(*(fingerprints.bin_codes(" ".join(w)) for w in (words, other))) - truth) < 0.08


def test_covering_masks_leave_out_any_three_bits():
    masks, rng = simhash.covering_masks(list(range(64)), 3), random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not bits & m for m in masks)


@pytest.mark.parametrize("crowded", [4096, 2])
def test_links_connect_all_near_fingerprints(spark, crowded):
    rng, prints = random.Random(2), set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(5):
            prints.add(centre)
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 3, crowded)
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    expected = {}
    for p in prints:
        if p not in expected:
            expected[p], open_ends = p, [p]
            while open_ends:
                a = open_ends.pop()
                near = [b for b in prints if b not in expected and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
                expected.update(dict.fromkeys(near, p))
                open_ends += near
    assert {p: roots.get(p, p) for p in prints} == expected


def test_simhash_groups(spark, folder):
    found = by_id(simhash.simhash_groups(spark, folder))
    assert found[0]["fingerprint"] == "0" * 16 and found[2]["component_id"] == 0
    assert found[6]["component_id"] == found[7]["component_id"] == 5


def test_quality_model_on_held_out_rows():
    good = [prose(i, 80) for i in range(60)]
    bad = [" ".join([f"word{i}"] * 80) if i % 2 else prose(i, 80).replace(" ", " ### ") for i in range(60)]
    rows, labels = [], []
    for label, kind in enumerate((bad, good)):
        for text in kind[:40]:
            counts = quality_model.bucket_counts(text)
            buckets = np.flatnonzero(counts)
            rows.append((buckets, counts[buckets] / counts.sum()))
            labels.append(label)
    weights, bias = quality_model.train(rows, labels)
    score = lambda t: bias + quality_model.bucket_counts(t) @ weights / quality_model.bucket_counts(t).sum()
    assert all(score(t) > 0 for t in good[40:]) and all(score(t) < 0 for t in bad[40:])


def test_document_quality_scores_every_row(spark, folder, texts):
    found = by_id(quality_model.document_quality(spark, folder))
    assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found.values())


def test_rule_ledger(spark, docs, texts):
    found = by_id(rule_ledger.ledger(docs))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            covered |= set(range(k, k + 5)) if often[window] > 1 else set()
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(covered)), i
        assert found[i]["word_chars"] == sum(len(w.decode()) for w in words)
    effects = {r["rule"]: r for r in rule_ledger.ablation(rule_ledger.ledger(docs), 2).collect()}
    assert effects["few_words"]["n_failed"] == sum(len((t or "").encode().split()) < 10 for t in texts)


def test_repeated_passages(spark, folder, texts):
    found, seen = by_id(passages.repeated_passages(spark, folder)), set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows, gone = [tuple(words[k : k + 50]) for k in range(len(words) - 49)], set()
        for k, window in enumerate(windows):
            gone |= set(range(k, k + 50)) if window in seen else set()
        seen |= set(windows)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_removed"], found[i]["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest()), i


def test_a_word_amid_repetitions_stays(spark):
    # Made-up texts of one repeated word; all their windows have the same representative.
    texts = [" ".join(["again"] * 55 + [word] + ["again"] * 100) for word in ("w1", "w3")]
    assert all(len(np.unique(passages.windows_of(t)[1])) == 1 for t in texts)
    clean = by_id(passages.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert clean[0]["text"] == texts[0] and clean[1]["text"] == "w3"


def test_hashes_of_runs_of_words():
    hashes = np.random.default_rng(5).integers(0, 2**64, 60, np.uint64)
    for size in (1, 2, 5, 25, 50, 60, 70):
        runs = [hashes[i : i + size].tolist() for i in range(max(1, 61 - size))]
        plain = [functools.reduce(lambda sum_, h: (sum_ * 0x9E3779B97F4A7C15 + h) % 2**64, run, 0) for run in runs]
        assert hashing.shingle_hashes(hashes, size).tolist() == hashing.mixed(np.array(plain, np.uint64)).tolist()
    assert len(hashing.shingle_hashes(hashes[:0], 5)) == 0


def test_stretches_share_a_representative():
    everything, nothing = (np.full(passages.BITMAP_BITS // 64, bits, np.uint64) for bits in (2**64 - 1, 0))
    # Made-up texts: different words, one word again and again, and both.
    for text in (" ".join(map(str, range(300))), "again " * 200, "again " * 120 + " ".join(map(str, range(90))), "too short", "", None):
        windows, least = passages.windows_of(text)
        expected = []
        for i, representative in enumerate(least.tolist()):
            if i and representative == least[i - 1] and expected[-1][1] <= 50:
                expected[-1][1] += 1
            else:
                expected.append([i, 1])
        starts, sizes, hashes = passages.stretches_of(text, everything)
        assert [list(x) for x in zip(starts.tolist(), sizes.tolist())] == expected and hashes.tolist() == windows.tolist()
        assert [len(x) for x in passages.stretches_of(text, nothing)] == [0, 0, 0]


def test_encoding_joins_halves_exactly(monkeypatch):
    monkeypatch.setattr(tokens, "LEAF", 7)
    bpe, rng = tokens.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), random.Random(4)
    for _ in range(400):
        text = "".join(rng.choice(["the", " ", "  ", "\n", "é", "12", "'s", "漢", "aaaa", " ", "!?", " x"]) for _ in range(rng.randint(0, 60)))
        ids = bpe.encode(text)
        assert ids == bpe.leaf(text) and bpe.decode(ids) == text.encode()


def test_languages(spark, folder, texts):
    assert {r["lang_pred"] for r in language_id.document_languages(spark, folder).collect()} <= {"en", "und"}
    kinds = {"a": "alpha beta gamma delta", "b": "ungefähr zwölf große boxkämpfer"}
    rng = random.Random(5)
    mixed = lambda k: " ".join(rng.choice(kinds[k].split()) for _ in range(30))
    names = ["a", "b"] * 20
    model = language_id.fit_centroids(np.array([language_id.trigram_counts(mixed(k)) for k in names]), names)
    assert [model.nearest(mixed(k))[0] for k in "abab"] == list("abab") and {model.nearest(t)[0] for t in ("12 !", "½ ² Ⅷ", "", None)} == {"und"}


def test_rare_languages_are_learned_from_all_their_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "fit_centroids", lambda counts, languages: Counter(languages))
    sizes = {"large": 3000, "middle": 1000, "rare": 15}
    rows = [(i, prose(i, 5), lang) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    used = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 600)
    assert used["rare"] == 15 and all(150 < used[lang] < 250 for lang in ("large", "middle"))


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((room for room in rooms if room >= length), default=None)
        if room is None:
            room = capacity
        else:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_plans_place_every_piece_in_few_sequences():
    rng = random.Random(8)
    for top in (1, 3, 40, 64) * 4:
        lengths = [rng.randrange(1, top + 1) for _ in range(rng.randrange(400))]
        table, ends = packing.plan(np.bincount(lengths, minlength=65)), Counter()
        for length, n in sorted(Counter(lengths).items()):
            mine = table[table["length"] == length]
            assert mine["first"].iloc[0] == 0
            for row, end in zip(mine.itertuples(), [*mine["first"][1:], n]):
                for nth in range(end - row.first):
                    place = row.sequence + nth // row.per, row.offset + nth % row.per * length
                    ends[place] += length
        by_sequence = {}
        for (sequence, offset), length in sorted(ends.items()):
            assert by_sequence.get(sequence, 0) == offset
            by_sequence[sequence] = offset + length
        assert max(by_sequence.values(), default=0) <= 64 and sum(by_sequence.values()) == sum(lengths)
        assert len(by_sequence) <= best_fit_decreasing(lengths, 64)


def test_packed_ids_are_those_of_the_tokenizers_library(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {(r["doc_id"], r["piece"]): r for r in packing.packed_documents(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -packing.CAPACITY))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            row = rows.pop((i, piece))
            assert (row["start"], row["length"], row["ids_crc32"]) == (start, end - start, crc32(np.array(ids[start:end], "<u4").tobytes()))
    assert not rows


def test_packing_loses_and_overlaps_nothing(spark, folder, texts):
    rows = packing.packed_documents(spark, folder).collect()
    encode = tiktoken.Encoding.encode_ordinary
    bpe = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = Counter()
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
    assert lengths == {i: len(encode(bpe, t or "")) + 1 for i, t in enumerate(texts)}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= packing.CAPACITY


def test_main_text(spark, folder):
    assert {r["page_id"]: r["text"] for r in main_text.page_texts(spark, folder).collect()} == {1: "A & b", 2: "", 3: ""}
    # An invented page whose article has no element of its own.
    page = (
        "<header><h1>Site</h1></header><div class='cookie-notice'>We use cookies</div><div><h2>Title</h2><p>" + "Long text. " * 20
        + "</p><p>Short.</p></div><section id=comments><p>" + "Reader says. " * 30 + "</p></section>"
    )
    assert main_text.main_text(page) == "Title\n" + " ".join(["Long text."] * 20) + "\nShort."


@pytest.mark.parametrize("mark", ["layout has-sidebar", "with-sidebar", "no-comments", "menu-open", "ad-free", "social-ready"])
def test_wrappers_named_after_what_they_surround_stay(mark):
    # Invented pages.
    text = "A sentence of the article. " * 12
    for page in (f"<div class='{mark}'><p>{text}</p></div>", f"<article><div class='{mark}'><p>{text}</p></div></article>"):
        assert main_text.main_text(page + "<div class='page-sidebar'><p>Elsewhere</p></div>") == text.strip()


def test_comments_in_article_elements_are_dropped():
    # Invented reader comments.
    text, said = "A sentence of the article. " * 12, "A reader says so. " * 60
    comment = f"<article class='comment first'><p>{said}</p><article><p>{said}</p></article></article>"
    assert main_text.main_text(f"<article><p>{text}</p>{comment}<p>The end.</p></article>") == f"{text.strip()}\nThe end."
    assert main_text.main_text(f"<article><p>{text}</p></article><section class=comments>{comment}</section>") == text.strip()


@pytest.mark.parametrize("piece", ["<a ", "<a '", '<a "x" \'', "<div>", "<p class=", "<!-", "</a ", "<script>", "&lt", "<b>x"])
def test_a_megabyte_of_open_tags(piece):
    start = time.process_time()
    main_text.main_text("<p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def test_main_text_keeps_all_sections():
    # Invented pages without an article element.
    first, second, last = ("One more sentence. " * n for n in (16, 21, 12))
    sections = ["Title", first.strip(), "History", second.strip(), "Yes.", "No.", "Why?", "So.", last.strip()]
    page = "<div><h2>Title</h2><p>{}</p><h2>History</h2><p>{}</p><p>Yes.</p><p>No.</p><h3>Why?</h3><p>So.</p><p>{}</p></div>".format(first, second, last)
    assert main_text.main_text(page) == "\n".join(sections)
    assert main_text.main_text(page.replace("<h2>History", "<div class=advert><p>Buy this.</p></div><h2>History")) == "\n".join(sections)

    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(40)) + "</ul>"
    assert main_text.main_text(menu + page + menu + f"<p>{'About this site. ' * 8}</p>") == "\n".join(sections)
    contents = menu.replace("'/", "'#")
    assert main_text.main_text(f"<p>{first}</p>{contents}<p>{second}</p>").split("\n") == [first.strip(), *(f"Topic {i}" for i in range(40)), second.strip()]
    more = "<ul><li><a href=/a>Read this</a><li><a href=/b>And this</a><li><a href=/c>And that</a></ul>"
    assert main_text.main_text(f"<p>{first}</p>{more}<p>{second}</p>").split("\n") == [first.strip(), "Read this", "And this", "And that", second.strip()]


def test_disclosing_terms_are_protected(spark):
    # Invented people and addresses: one name appears only beside its own address.
    rows = [(i, f"{prose(i, 8, 'k')} Zorblatt writes from zb@mail.example {prose(i + 50, 8, 'm')}") for i in range(5)]
    rows += [(i, prose(i, 30)) for i in range(5, 60)] + [(60, None), (61, "")]
    clean = by_id(private_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all("Zorblatt" not in clean[i]["text"] and "[EMAIL]" in clean[i]["text"] for i in range(5))
    assert clean[30]["text"] == rows[30][1] and clean[60]["text"] is None


def test_disclosing_terms_are_protected_in_every_document(spark):
    # Invented people and addresses: the name stands beside its address, far from it, and without it.
    rows = [(i, f"{prose(i, 8, 'k')} Zorblatt writes from zb@mail.example {prose(i + 50, 8, 'm')}") for i in range(20)]
    rows += [(20, f"Zorblatt {prose(90, 200)} zb@mail.example"), (2**60 + 1, f"{prose(91, 20)} Zorblatt, {prose(92, 20)}"), (None, f"Zorblatt {prose(93, 20)}")]
    rows += [(i, prose(i, 30)) for i in range(22, 2000)]
    clean = by_id(private_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(clean) == len(rows) and not any("Zorblatt" in r["text"] for r in clean.values())
    assert clean[2**60 + 1]["text"] == rows[21][1].replace("Zorblatt,", ",") and clean[30]["text"] == rows[31][1]


def test_names_seen_once_are_protected_and_rare_words_stay(spark):
    # Invented people and addresses: each name and each odd word stands beside one address, in one document only.
    names = [f"{chr(65 + i % 26)}olt{'aeiou'[i // 26]}k" for i in range(100)]
    rows = [(i, f"{prose(i, 20, 'k')}. Write to {name} at u{i}@mail.example about qu{name.lower()} soon. {prose(i + 200, 20, 'k')}") for i, name in enumerate(names)]
    rows += [(i, f"{prose(i, 30)} about write soon to at.") for i in range(100, 600)]
    clean = by_id(private_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert not any(name in clean[i]["text"] for i, name in enumerate(names))
    assert all(f" about qu{name.lower()} soon. " in clean[i]["text"] for i, name in enumerate(names))
    assert all(clean[i]["text"] == text for i, text in rows[100:])


def test_words_written_as_names():
    assert private_data._names("Ask Dr. Orla Venn. She knows. name: Quill,\nThen go to Brin") == {"ask", "dr", "orla", "venn", "quill", "brin"}


def test_words_beside_many_addresses():
    # Invented addresses: thousands in one text, each beside words of its own.
    text = " ".join(f"left{'x' * (i % 3)} u{i}@mail.example, right" for i in range(20000))
    spans = private_data.all_spans(text, ["right"])
    assert len(spans) == 40000 and {text[a:b] for kind, a, b in spans if kind == "term"} == {"right"}
    assert sum(1 for _ in private_data._nearby(text, spans[:20000])) == 3 * 20000 - 1  # one word before and two after each, but one after the last


def test_empty_table(spark, docs, folder, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    for report in (
        simhash.simhash_groups, quality_model.document_quality, rule_ledger.document_rules, passages.repeated_passages,
        tokens.encoded_documents, language_id.document_languages, packing.packed_documents, private_data.personal_data_spans,
    ):
        assert report(spark, str(tmp_path)).count() == 0
