"""Synthetic edge-case rows appended to the smallest test tables."""

import json
from datetime import datetime

TEXTS = [
    "This is a great video! \U0001f60a",
    "Check https://Ex.com/a?b=c&d=%20e#frag now",
    "see www.site.org/x_y, ok",
    'http://a.b "quoted" HTTPS://UP.COM/[x]',
    "don't STOP... it's 5\xa0o'clock\u3000ok",
    "line1\nline2\r\nline3\ttab\n",
    "   ",
    "",
    "\u200b",
    "\x1c\x85\u2028",
    "\U0001f600\U0001f600",
    "caf\xe9 nai\u0308ve \xfcber \u212aelvin",
    "a I x",
    "http://only.url/path",
    "x http:// y https://~t z wwhttp://a#w.b",
    "null",
    "NA",
    "İstanbul STRASSE ΣΣ ΟΔΟΣ!",
    "w\x0bv\x1ct\x85u",
    "www.a.b!c'd http://q(1)*2\\3;4=5<6>7^8_9`0",
    "the of and The",
    "not but however no yet",
    "videos Videos videos! axes bases men glasses children series s",
    "go go go go go",
    "\U0001d400\U0001d401 snake_case \xbd\xbd 12",
    " " * 3000 + "edge" + " " * 3000 + "spaces\u2003",
    "word " * 5000,
]

BODIES = [
    None,
    "",
    "null",
    "{}",
    '"comment"',
    '{"comment": "fine"} trailing',
    '{"comment": "fine"}{"comment": "twice"}',
    '{"comment": "fine"},0]',
    '{"comment": "fine"}]',
    "{'comment': 'single quotes'}",
    '{comment: "bare name"}',
    '{"comment": "raw\nline break"}',
    '{"comment": "bad \\q escape"}',
    '{"comment": "fine", "other": [1, }',
    '{"Comment": "wrong case"}',
    '{"comment": 42}',
    '{"comment": true}',
    '{"comment": {"text": "nested"}}',
    '{"outer": {"comment": "nested"}}',
    '[{"comment": "in an array"}]',
    '{"comment": "[\\"looks like a batch\\"]"}',
    ' \n{"client": {"a": [null]}, "comment": " \\ud83d\\ude00 great\\u0021 "}\r\n',
    '{"comment": "\\u00a0\\u001f"}',
    '{"comment": "\\ud83d\\ude00"}',
    '{"comment": []}',
    '{"comment": ["same", "same", "the"]}',
    '{"comment": ["fine", " "]}',
    '{"comment": ["fine", 7]}',
    '{"comment": ["fine", null]}',
    '{"comment": [["nested"]]}',
]

_NOON = datetime(2025, 3, 5, 12)
_END_OF_DAY = datetime(2025, 3, 5, 23, 59, 59)
_LABELS = ["positive", "negative", "positive", "Positive", "", None]
_COMMENTS = [(text, label) for text in [*TEXTS, None] for label in _LABELS]
_REQUESTS = [
    (endpoint, body)
    for endpoint in ("/predict", "/batch_predict", "/Predict")
    for body in BODIES
]
_MODEL_INFO = json.dumps({"run_id": "run-a", "model_path": "model"})

ROWS = {
    "raw_comments": [(-index, *comment) for index, comment in enumerate(_COMMENTS)],
    "split_comments": [
        (-3 * index - offset, split_name, *comment)
        for index, comment in enumerate(_COMMENTS)
        for offset, split_name in enumerate(["train", "val", "test"])
    ],
    "dataset_files": [
        ("no csv/readme.csv.txt", "no csv", "nothing here"),
        (
            "odd names/_old/a+b %41 [1].CSV",
            "odd names",
            "Comment,Sentiment\nhidden,neutral\n",
        ),
        ("odd names/12:30 \xe9.csv", "odd names", "Comment,Sentiment\ncolon,negative"),
        (
            "odd names/100% +.csv",
            "odd names",
            "Comment,Sentiment\r\nplus,positive\r\na,b,c\r\n",
        ),
    ],
    "service_requests": [
        (-index, _END_OF_DAY, *request) for index, request in enumerate(_REQUESTS)
    ]
    * 2,
    "tracking_runs": [
        ("run-a", -1, None, _NOON, "FINISHED"),
        ("run-b", -1, "tied", _NOON, "FINISHED"),
        ("run-c", -1, "overwritten by NaN", _NOON, "FINISHED"),
        ("run-d", -2, "wrong case", _NOON, "finished"),
    ],
    "run_logs": [
        (-1, "run-a", _NOON, "metric", "accuracy", None, 0.5),
        (-2, "run-b", _NOON, "metric", "accuracy", None, 0.5),
        (-3, "run-b", _NOON, "metric", "accuracy", None, 0.9),
        (-4, "run-c", _NOON, "metric", "accuracy", None, 0.99),
        (-5, "run-c", _END_OF_DAY, "metric", "accuracy", None, float("nan")),
        (-6, "run-d", _NOON, "metric", "accuracy", None, 0.7),
        (-7, "run-a", _NOON, "param", "max_depth", "3", None),
        (-8, "run-a", _END_OF_DAY, "param", "max_depth", None, None),
        (-9, "run-a", _END_OF_DAY, "tag", "accuracy", "high", 1.0),
        (-10, "run-a", _NOON, "metric", "test_accuracy", None, 0.0),
        (-11, "unknown run", _NOON, "metric", "accuracy", None, 1.0),
    ]
    * 2,
    "holdout_predictions": [
        ("run-a", -1, 0, 0),
        ("run-b", -1, 1, 0),
        ("run-c", -1, None, 7),
        ("run-d", -1, 0, None),
        ("run-a", 63, 2, -1),
        ("run-b", 63, 2, 2),
        ("run-d", 62, 1, 1),
    ]
    * 2,
    "model_registrations": [
        (-1, _NOON, "made up", None, _MODEL_INFO),
        (-2, _NOON, "made up", "Staging", _MODEL_INFO),
        (-3, _END_OF_DAY, "made up", "staging", _MODEL_INFO),
        (-4, _NOON, "made up", "staging", _MODEL_INFO + " trailing"),
        (-5, _NOON, "made up", "staging", _MODEL_INFO.replace('"model"', "5")),
        (-6, _NOON, "made up", "staging", _MODEL_INFO.replace('"', "'")),
        (-7, _NOON, "only invalid", "staging", _MODEL_INFO.replace("run-a", "RUN-A")),
        (-8, _NOON, "only invalid", "staging", None),
    ],
}
