"""Parsing of uploaded CSV lines: quoting, delimiters, padding and re-uploads."""

from __future__ import annotations

from nearfolk.sources import uploads
from tests.fixtures import LINES

# Lines below are made up for the test, including deliberately broken ones.
RATING_FILE = [
    (1, "ratings_a.csv", 1, "﻿userId,movieId,rating,timestamp\r"),
    (1, "ratings_a.csv", 2, "10,20,4.5,1600000000\r"),
    (1, "ratings_a.csv", 3, ""),
    (1, "ratings_a.csv", 4, " 11 , 21 ,3, 1600000001"),
    (1, "ratings_a.csv", 5, "12;22;4.0;1600000002"),
    (1, "ratings_a.csv", 6, "13,23,,1600000003"),
    (1, "ratings_a.csv", 7, "14,24,NaN,1600000004"),
    (1, "ratings_a.csv", 8, "15,25,four,1600000005"),
    (1, "ratings_a.csv", 9, "16,26.0,4.0,1600000006"),
    (1, "ratings_a.csv", 10, "17,27,4.0"),
    (1, "ratings_a.csv", 11, "18,28,4.0,1600000008,mobile"),
    (1, "ratings_a.csv", 11, "18,28,4.0,1600000008,mobile"),
    (2, "ratings_a.csv", 1, "userId,movieId,rating,timestamp"),
    (2, "ratings_a.csv", 2, "99,99,1.0,1600000000"),
    (3, "ratings_b.csv", 1, "userId,movieId,rating,timestamp,device"),
    (3, "ratings_b.csv", 2, "19,29,2.0,1600000009,tv"),
    (3, "ratings_b.csv", 3, "20,30,2.0,1600000010"),
]

MOVIE_FILE = [
    (5, "movies_a.csv", 1, "movieId,title,genres"),
    (5, "movies_a.csv", 2, '1,"Say ""Hi"", Bob (1999)",Comedy'),
    (5, "movies_a.csv", 3, '2,"Harbor, The (1943)",'),
    (5, "movies_a.csv", 4, '3,"Broken, Title (2000),Drama'),
    (5, "movies_a.csv", 5, "4,Plain Title (2001),Drama|War\r"),
    (5, "movies_a.csv", 6, "5,Too,Many,Fields"),
    (5, "movies_a.csv", 7, '6,"  Spaced  ",Drama'),
    (5, "movies_a.csv", 8, "x7,Bad Id,Drama"),
    (5, "movies_a.csv", 9, '8,"",Drama'),
]


def test_rating_lines(spark):
    lines = spark.createDataFrame(RATING_FILE, LINES)
    valid, bad = uploads.ingest_rating_lines(lines)
    got = {(r.file_id, r.line_no): (r.user_id, r.item_id, r.rating) for r in valid.collect()}
    assert got == {
        (1, 2): (10, 20, 4.5),
        (1, 4): (11, 21, 3.0),
        (1, 6): (13, 23, None),
        (1, 7): (14, 24, None),
        (3, 2): (19, 29, 2.0),
    }
    assert {(r.file_id, r.line_no) for r in bad.collect()} == {(1, 5), (1, 8), (1, 9), (1, 10), (1, 11), (3, 3)}
    rated = {r.line_no: r.rated_at for r in valid.where("file_id = 1").collect()}
    assert rated[2].year == 2020


def test_positional_scan_ignores_trailing_fields(spark):
    lines = spark.createDataFrame(RATING_FILE, LINES)
    got = {(r.file_id, r.line_no) for r in uploads.scan_ratings_by_position(lines).collect()}
    assert got == {(1, 2), (1, 4), (1, 6), (1, 7), (1, 10), (1, 11), (3, 2), (3, 3)}


def test_movie_lines(spark):
    lines = spark.createDataFrame(MOVIE_FILE, LINES)
    valid, bad = uploads.ingest_movie_lines(lines)
    got = {r.line_no: (r.item_id, r.title, r.genres) for r in valid.collect()}
    assert got == {
        2: (1, 'Say "Hi", Bob (1999)', "Comedy"),
        3: (2, "Harbor, The (1943)", None),
        5: (4, "Plain Title (2001)", "Drama|War"),
        7: (6, "  Spaced  ", "Drama"),
    }
    assert {r.line_no for r in bad.collect()} == {4, 6, 8, 9}


def test_validation_report(spark):
    lines = spark.createDataFrame(RATING_FILE + MOVIE_FILE, LINES)
    rep = {r.file_id: r for r in uploads.upload_validation_report(lines).collect()}
    assert (rep[1].lines, rep[1].blank, rep[1].valid, rep[1].invalid, rep[1].reupload) == (11, 1, 4, 5, False)
    assert (rep[2].reupload, rep[2].valid) == (True, 1)
    assert (rep[5].kind, rep[5].valid, rep[5].invalid) == ("movies", 4, 4)


def test_every_line_is_kept_or_quarantined(spark):
    """Deliberately broken lines: a number no timestamp holds, two carriage returns, a file without line 1."""
    rows = [
        (1, "ratings_a.csv", 1, "userId,movieId,rating,timestamp"),
        (1, "ratings_a.csv", 2, "1,2,3.0,1600000000000000"),
        (1, "ratings_a.csv", 3, "1,2,3.0,1600000000\r\r"),
        (1, "ratings_a.csv", 4, "\r\r"),
        (1, "ratings_a.csv", 5, "\r"),
        (1, "ratings_a.csv", 6, "1,2,3.0,-9223372036854775808"),
        (1, "ratings_a.csv", 7, "1,2,3.0,1600000000\r"),
        (2, "ratings_b.csv", 2, "1,2,3.0,1600000000"),
        (2, "ratings_b.csv", 3, "  "),
    ]
    lines = spark.createDataFrame(rows, LINES)
    valid, bad = uploads.ingest_rating_lines(lines)
    assert [(r.file_id, r.line_no) for r in valid.collect()] == [(1, 7)]
    assert sorted((r.file_id, r.line_no) for r in bad.collect()) == [(1, 2), (1, 3), (1, 4), (1, 6), (2, 2), (2, 3)]
    outcomes = {(r.file_id, r.line_no): r.outcome for r in uploads.line_outcomes(lines).collect()}
    assert outcomes[1, 1] == "header" and outcomes[1, 5] == "blank" and outcomes[1, 7] == "valid"
    assert sum(outcome == "invalid" for outcome in outcomes.values()) == 6
