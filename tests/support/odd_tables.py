"""A small dataset of edge-case rows. All texts, names and URLs are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from plaudit.operators.pages import NOT_FOUND_MARKER

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)

WORD_LISTS = {
    "lexicon": [
        *[
            ("film", 10),
            ("fill", 5),
            ("firm", 50),
            ("good", 90),
            ("bad", 90),
            ("bed", 90),
            ("plot", 7),
            ("a", 99),
        ],
        *[
            ("not", 80),
            ("the", 99),
            ("like", 9),
            ("cafes", 1),
            ("see", 4),
            ("wolves", 2),
            ("abc", 1),
            ("mice", 3),
        ],
        *[
            ("Great", 70),
            ("café", 70),
            ("stories", 2),
            ("axes", 1),
            ("glasses", 1),
            ("so", 30),
            ("do", 30),
        ],
    ],
    "noun_lemmas": [
        *[
            ("story", []),
            ("wolf", None),
            ("mouse", ["mice", None]),
            ("cafe", []),
            ("axis", ["axes"]),
            ("y", []),
        ],
        *[
            ("ax", ["axes"]),
            ("glass", []),
            ("glasses", []),
            ("woman", []),
            ("yes", []),
            ("Film", ["filmen"]),
        ],
    ],
    "gazetteer": [
        *[
            ("Ada Stone",),
            ("Ada Stone",),
            ("Ada",),
            ("Stone Age Man",),
            ("Age",),
            ("Ada Stone Age Man Of Steel",),
        ],
        *[
            ("Lord of Rain",),
            ("Jean-Luc",),
            ("Renée",),
            ("Ada  Lee",),
            ("",),
            ("Bo Bo",),
        ],
    ],
    "stop_words": [(word,) for word in "the a is i do so no not nor of this t".split()],
    "replacements": [
        *[
            (source, replacement, "character")
            for source, replacement in zip("é’ß\xa0…", ["e", "'", "ss", " ", "..."])
        ],
        *[
            ("\u0301", "", "character"),
            ("😀", ":)", "character"),
            ("½", " 1/2", "character"),
            ("a", "x", "character"),
        ],
        *[
            ("don't", "do not", "contraction"),
            ("gonna", "going to", "contraction"),
            ("i'm", "i am", "contraction"),
        ],
        *[("shouldn't've", "should not have", "contraction"), ("ü", "ue", "other")],
    ],
}

# Synthetic reviews, many of them deliberately malformed.
TEXTS = [
    *[
        None,
        "",
        " ",
        "\xa0\t",
        "x",
        "NULL",
        "\\N",
        '"',
        "#1 film",
        "<br />",
        "10/10",
        "a,b;c\r\nd\re\n",
        ' "q" \\',
    ],
    "<b>Sooo</b> good! I don't like 2 cafés. See www.example.com",
    "Don’t DON'T gonna Gonna't shouldn't've don''t Dora's I'M 'don't' 1don't",
    "a<br /><br />b &amp;amp; c <3 &lt;b&gt;x &nope; &#39 &#x263A; &#150; &#0; &#99999999999; Q&A &amp",
    """<SCRIPT>var t = "</p>";</script ><!-- a > b --><a title="x > y" id='>'>good</a><style>p{}</style> <i""",
    "Good. Bad!!! Why?” Mr. Smith left Mr. Ash with Mr. Oak.\xa0(Yes.) One.<br />Two. ",
    "see HTTPS://Example.com/a, ok http://www2.example.com example.com xwww.a-b.cd\xa0e www.a-.bc www.a.b",
    "sooo goood good 1000 ééé Aaa !!! 😀😀😀 ___ 𝒂𝒂𝒂 ٣٣٣ ½",
    "café Straße über 映画 Renée…",
    "Ada Stone Age Man stone fun fun Stone. Ada Stone Age Man Of Steel, Ada Lee; Lord of Rain Jean-Luc Ada",
    "Bo Bo Bo Bo Bo. This is Not no nor Good Film",
    "flim filn Film zzzzzz teh ca bd great Plto lpto " + "q" * 300,
    "Stories wolves mice axes glasses womens yessssss yeseses filmen ies s walked",
]
SENTIMENTS = [
    "positive",
    "negative",
    "1",
    "0",
    "positive",
    "negative",
    None,
    "Positive",
    " 1",
    "-1",
    "-0",
    "007",
]
SENTIMENTS += [
    "1.0",
    "",
    "2147483648",
    "1\n",
    "positive",
    "negative",
    "positive",
    "negative",
]

# Synthetic CSV file contents, most of them deliberately malformed.
CSV_TEXTS = [
    "",
    "\ufeffreview,sentiment",
    '\n\r\nreview,sentiment\r\n"good, ""very""\r\ngood",positive\r\n\r\nNULL, 0\r\n,\r\n"",""\r\n\\,"1"',
    'review,sentiment\nflim,0\nflim,0\nalone\na,b,c\n \n"cut off, here\nbad,negative\n',
    '\ufeff"re,view",sentiment,extra\nsa"id,1\n"closed"late,1\nflim,0\n0,flim\n,flim\nflim,\n"\n\n",negative\n',
    '"review,sentiment\nbad,0\n',
]

_PREPARED_TEXTS = [
    None,
    "",
    " ",
    " Not  GOOD\tplot ",
    "null",
    'a;b "c"\r\n\\N',
    "ÉTÉ été x_1 42\xa0плохо",
    "\n",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        **WORD_LISTS,
        "reviews": _make_reviews(rng),
        "review_files": _make_review_files(),
        "prepared_reviews": prepared_reviews(rng, 150),
        "model_scores": _make_model_scores(rng),
        "model_terms": _make_model_terms(rng),
        "trial_log": _make_trial_log(rng),
        "page_snapshots": _make_page_snapshots(rng),
    }


def prepared_reviews(rng: random.Random, n_rows: int) -> list[tuple]:
    """Generate prepared reviews whose text correlates with the label. About a third have identical text."""
    rows = []
    for review_id in rng.sample(range(-(10**12), 10**12), n_rows):
        sentiment = rng.choice([0, 0, 0, 1, 1, 1, 1, None, 2])
        words = (
            ["good", "great", "fun"]
            if (sentiment == 1) ^ (rng.random() < 0.15)
            else ["bad", "dull", "slow"]
        )
        words += ["film", "plot", "good", "bad", f"rare{rng.randrange(60)}"]
        sampled_text = " ".join(rng.choices(words, k=rng.randint(1, 12)))
        text = rng.choices(
            [sampled_text, "film plot", rng.choice(_PREPARED_TEXTS)], [4, 2, 1]
        )[0]
        names = rng.choice(
            [
                None,
                [],
                ["Ada", "Ada", "ada"],
                ['A;"b"|\\', None],
                [""],
                ["Ada", "Renée\n"],
            ]
        )
        split = rng.choices(["train", "test", "Train"], [15, 5, 1])[0]
        rows.append(
            (
                review_id,
                split,
                text,
                sentiment,
                rng.choice([None, 1, 2, 9]),
                rng.randrange(999),
                names,
            )
        )
    return rows


def _make_reviews(rng: random.Random) -> list[tuple]:
    return [
        (
            3 * i - 20,
            text,
            SENTIMENTS[i % len(SENTIMENTS)],
            rng.choice([None, 1, 1, 2, 3]),
            rng.choice(
                [
                    None,
                    START_TIME,
                    START_TIME - timedelta(microseconds=1),
                    START_TIME + timedelta(days=40),
                ]
            ),
        )
        for i, text in enumerate(TEXTS * 3)
    ]


def _make_review_files() -> list[tuple]:
    file_versions = [
        ("a", 2),
        ("b", 1),
        ("a", 1),
        ("b", 1),
        ("B", 0),
        ("c", 0),
        ("d", 0),
        ("e", 0),
        ("d", 3),
        ("f", 0),
    ]
    return [
        (i, name, CSV_TEXTS[i % len(CSV_TEXTS)], START_TIME + timedelta(days=day))
        for i, (name, day) in enumerate(file_versions)
    ]


def _make_model_scores(rng: random.Random) -> list[tuple]:
    scorers = {
        "smooth": lambda label: rng.random() + 0.3 * label,
        "tied": lambda label: rng.choice([-0.0, 0.0, 0.5, 1.0, label]),
        "Constant": lambda label: 0.5,
        "constant": lambda label: 0.5,
        "gaps": lambda label: rng.choice(
            [None, float("nan"), float("inf"), -float("inf"), -label, 3.0]
        ),
        "silent": lambda label: None,
    }
    rows = [
        (sample_id, "one class", "test", 1, sample_id / 10, 1) for sample_id in range(5)
    ]
    rows += [(0, "unlabelled", "holdout", None, 0.5, None)]
    for name, scorer in scorers.items():
        for sample_id in range(240 if name == "smooth" else 60):
            label, split = rng.choice([0, 0, 0, 1, 1, 1, None, 2]), rng.choice(
                ["train", "test"]
            )
            rows.append(
                (
                    sample_id,
                    name,
                    split,
                    label,
                    scorer(float(label == 1)),
                    rng.choice([0, 1, 1, None, -1]),
                )
            )
    return _add_duplicates(rng, rows)


def _make_model_terms(rng: random.Random) -> list[tuple]:
    rows = [
        (1, f"rare{n}", rng.uniform(1, 5), rng.choice([0.0, -0.0, 1.0, -1.0, 0.5]))
        for n in range(90)
    ]
    rows += [
        (2, "film", 0.0, 4.0),
        (2, "(intercept)", 3.0, -0.25),
        (3, "(intercept)", 1.0, 0.0),
        (3, "Good", 1.0, 1.0),
    ]
    weights = {
        "good": 2.0,
        "bad": -2.0,
        "plot": 0.5,
        "film": 0.0,
        "not": -900.0,
        "(intercept)": 0.1,
    }
    return rows + [
        (9, feature, 1.0 + len(feature), weight) for feature, weight in weights.items()
    ]


def _make_trial_log(rng: random.Random) -> list[tuple]:
    rows = [(-1, 99, 0, None, None, None, None, "running", None, START_TIME)]
    for entry_id in range(120):
        params = rng.choice(
            [
                ("naive_bayes", 0.5, None, None),
                ("log_reg", None, "l2", 2.0),
                (None,) * 4,
            ]
        )
        status = rng.choice(["ok", "ok", "ok", "OK", "running", "fail"])
        auc = rng.choice([0.0, 0.8, 0.8, 1.0, 1.5, None, float("nan")])
        logged_at = START_TIME + timedelta(hours=rng.randrange(3))
        rows.append(
            (
                entry_id,
                rng.randrange(8),
                rng.randrange(5),
                *params,
                status,
                auc,
                logged_at,
            )
        )
    return _add_duplicates(rng, rows)


def _make_page_snapshots(rng: random.Random) -> list[tuple]:
    bodies = [
        None,
        "",
        NOT_FOUND_MARKER.lower(),
        NOT_FOUND_MARKER.replace(".", "!"),
        f"<p>{NOT_FOUND_MARKER}</p>",
    ]
    rows = [
        (-1, "https://never.example", None, START_TIME),
        (-2, "https://gone.example", NOT_FOUND_MARKER, START_TIME),
    ]
    rows += [
        (-i, "https://steady.example", "", START_TIME + timedelta(minutes=i))
        for i in range(3, 90)
    ]
    for snapshot_id in range(150):
        url = rng.choice(
            ["https://hot.example"] * 3
            + ["https://Hot.example", "https://flat.example"]
        )
        body = rng.choices(bodies, [1, 1, 1, 1, 4])[0]
        rows.append(
            (
                snapshot_id,
                url,
                body,
                START_TIME + timedelta(minutes=5 * rng.randrange(40)),
            )
        )
    return _add_duplicates(rng, rows)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows
