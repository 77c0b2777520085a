"""Writers and loaders: required layouts, explicit nulls, and re-runs that replace instead of append."""

import glob
import json
import os
import tempfile

from tablekit.plans import beers, businesses


def _read_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))
    return parts, [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]


def test_category_rollup_single_ordered_file(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tablekit-w-"), "rollup")
    df = businesses.business_category_rollup(spark, sf_small)
    businesses.write_category_rollup(df, out)
    parts, lines = _read_text(out)
    assert len(parts) == 1 and len(lines) == df.count()
    fields = [ln.split("\t") for ln in lines]
    assert all(len(f) == 5 for f in fields)
    keys = [(f[0], -int(f[2]), f[1]) for f in fields]
    assert keys == sorted(keys)


def test_reviewer_histograms_one_csv_per_segment(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tablekit-w-"), "hist")
    businesses.write_reviewer_histograms(businesses.reviewer_city_histograms(spark, sf_small), out)
    for seg in ("all", "good", "bad"):
        files = glob.glob(os.path.join(out, f"segment={seg}", "*.csv"))
        assert len(files) == 1
        assert open(files[0], encoding="utf-8").readline().strip() == "reach,n_users"


def test_style_means_file(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tablekit-w-"), "ibu")
    df = beers.style_mean_ibu(spark, sf_small)
    beers.write_style_means(df, out)
    _parts, lines = _read_text(out)
    means = [float(ln.split("\t")[1]) for ln in lines]
    assert means == sorted(means, reverse=True) and len(lines) == df.count()


def test_review_ingest_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="tablekit-w-")
    src = os.path.join(work, "reviews.jsonl")
    # made-up review records; the second line repeats the first delivery
    rec = {"review_id": "r1", "user_id": "u1", "business_id": "b9", "stars": None, "useful": 2, "funny": None,
           "cool": 0, "text": "Café 'tis fine", "date": "2016-03-01 10:00:00"}
    rec2 = dict(rec, review_id="r2", text=None)
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r) for r in (rec, rec, rec2)))
    for _ in range(2):
        t = businesses.ingest_reviews_jsonl(spark, src, "t_reviews")
    rows = {r["review_id"]: r for r in t.collect()}
    assert set(rows) == {"r1", "r2"}
    assert rows["r1"]["text"] == "Café 'tis fine" and rows["r1"]["stars"] is None


def test_beer_files_converted_with_explicit_nulls(spark):
    work = tempfile.mkdtemp(prefix="tablekit-w-")
    b, br = os.path.join(work, "beers.csv"), os.path.join(work, "breweries.csv")
    with open(b, "w", encoding="utf-8") as fh:
        fh.write("id,name,style,abv,ibu,ounces,brewery_id\n1,Pale,IPA ,0.065,35.0,12.0,0\n2,Dark,Stout, NA,-,16.0,99\n")
    with open(br, "w", encoding="utf-8") as fh:
        fh.write("brewery_id,name,city,state\n0,Works,Town, WA\n")
    beers_df, _brew = beers.convert_beer_files(spark, b, br, os.path.join(work, "out"))
    lines = [json.loads(x) for f in glob.glob(os.path.join(work, "out", "beers", "*.json")) for x in open(f, encoding="utf-8")]
    assert {"id": 2, "name": "Dark", "style": "Stout", "abv": None, "ibu": None, "ounces": 16.0, "brewery_id": 99} in lines
    assert {r["id"]: r["style"] for r in beers_df.collect()}[1] == "IPA "


def test_team_and_word_writers(spark, sf_small):
    from tablekit.plans import plays, review_text

    work = tempfile.mkdtemp(prefix="tablekit-w-")
    margin = plays.team_mean_margin(spark, sf_small)
    plays.write_team_lines(margin, os.path.join(work, "margin"), "mean_margin")
    parts, lines = _read_text(os.path.join(work, "margin"))
    vals = [float(ln.split("\t")[1]) for ln in lines if ln.split("\t")[1]]
    assert len(parts) == 1 and vals == sorted(vals, reverse=True)
    ratio = plays.team_run_pass_ratio(spark, sf_small)
    plays.write_team_lines(ratio, os.path.join(work, "ratio"), "run_pass_ratio")
    _parts, lines = _read_text(os.path.join(work, "ratio"))
    vals = [float(ln.split("\t")[1]) for ln in lines]
    assert vals == sorted(vals)
    words = review_text.long_word_count(spark, sf_small)
    review_text.write_word_counts(words, os.path.join(work, "words"))
    _parts, lines = _read_text(os.path.join(work, "words"))
    assert len(lines) == words.count() and all(len(ln.split("\t")) == 2 for ln in lines)
    scored = review_text.useful_review_words(spark, sf_small, min_count=5)
    review_text.write_segment_words(scored, os.path.join(work, "segments"))
    for seg in [r[0] for r in scored.select("segment").distinct().collect()]:
        _parts, lines = _read_text(os.path.join(work, "segments", seg))
        scores = [float(ln.split("\t")[1]) for ln in lines]
        assert scores == sorted(scores, reverse=True)


def test_listing_in_three_orders(spark, sf_small):
    work = tempfile.mkdtemp(prefix="tablekit-w-")
    listing = beers.style_beer_listing(spark, sf_small)
    beers.write_style_listings(listing, work)
    for sub, col, rev in (("by_style", 2, False), ("by_ibu", 3, True), ("by_abv", 4, True)):
        _parts, lines = _read_text(os.path.join(work, sub))
        keys = [ln.split("\t")[col] for ln in lines]
        keys = [float(k) for k in keys] if col > 2 else keys
        assert keys == sorted(keys, reverse=rev) and len(lines) == listing.count()
