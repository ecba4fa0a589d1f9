"""Delimited files round-trip exactly; site exports read by header name.

Titles below are made up for the tests.
"""

import os
import tempfile
from reelbook.plans.ledger import ledger_from_export_files
from reelbook.sources.saved_pages import read_saved_pages

from tests.fixtures import FILES_SCHEMA, GOLDEN_LEDGER, T0, golden

TRICKY = [" leading", "trailing ", 'with "quotes"', "comma, inside", "tab\tinside",
          "line\nbreak", "crlf\r\nbreak", "no break space", "NA", "null", "", None,
          "Ёлки & «Палки»", "Й decomposed"]


def _tmp():
    return tempfile.mkdtemp(prefix="reelbook-files-")


def _write(path, text, codec, bom):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(bom + text.encode(codec))


def test_ledger_from_export_files(spark):
    root = _tmp()
    files, votes, lists, legacy = golden(spark)

    def table(rows, names):
        lines = ["\t".join(names)] + ["\t".join(r[ours] or "" for ours in names.values()) for r in rows]
        return "\r\n".join(lines) + "\r\n"

    votes, lists, legacy = [df.orderBy("row_no").collect() for df in (votes, lists, legacy)]
    # The two rating files order their columns differently; one list file has no rows.
    _write(f"{root}/votes/1.tsv", table(votes[:2], {
        "Date": "date_text", "Title": "title", "Year": "year_text", "Score": "score"}), "utf-16-le", b"\xff\xfe")
    _write(f"{root}/votes/4.tsv", table(votes[2:], {
        "Year": "year_text", "Score": "score", "Title": "title", "Date": "date_text"}), "utf-16-be", b"\xfe\xff")
    lists_header = {"Title": "title", "ListTitle": "list_title", "Year": "year_text", "Date": "date_text"}
    _write(f"{root}/lists/2.tsv", table(lists, lists_header), "utf-16-le", b"\xff\xfe")
    _write(f"{root}/lists/5.tsv", table([], lists_header), "utf-16-le", b"\xff\xfe")
    _write(f"{root}/legacy/3.tsv", table(legacy, {
        "number": "number", "movie": "movie", "year": "year_text", "orig_name": "orig_name",
        "date_added_kp": "date_added_kp"}), "utf-8", b"")
    more = spark.createDataFrame([(4, 7, "votes", "w.csv", "UTF-16BE", T0, T0),
                                  (5, 7, "lists", "m.csv", "UTF-16LE", T0, T0)], FILES_SCHEMA)
    ledger = ledger_from_export_files(spark, root, files.unionByName(more), os.path.join(root, "ledger"))
    assert {r.user_id for r in ledger.collect()} == {7}
    assert sorted(tuple(r)[1:] for r in ledger.collect()) == sorted(GOLDEN_LEDGER)


def test_saved_pages_read_whole(spark):
    # Made-up pages for the test: a nested folder, CRLF and a trailing newline kept, other files skipped.
    root = _tmp()
    os.makedirs(os.path.join(root, "user=17", "older"))
    pages = {os.path.join(root, "user=17", "a.html"): "<ul id='itemList'><li>Ёлки\r\n</li></ul>\n",
             os.path.join(root, "user=17", "older", "b.html"): "<p>нет списка</p>",
             os.path.join(root, "c.html"): "<html></html>"}
    for name, text in pages.items():
        with open(name, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with open(os.path.join(root, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not a page")
    rows = read_saved_pages(spark, root).collect()
    got = {r.file_path.split(root, 1)[1]: (r.user_id, r.html) for r in rows}
    assert got == {"/user=17/a.html": (17, pages[os.path.join(root, "user=17", "a.html")]),
                   "/user=17/older/b.html": (17, "<p>нет списка</p>"),
                   "/c.html": (None, "<html></html>")}
    assert len({r.page_id for r in rows}) == 3
    assert {r.user_id for r in read_saved_pages(spark, root, user_id=5).collect()} == {5}
