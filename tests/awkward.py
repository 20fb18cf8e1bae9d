"""Generate a small dataset with many edge cases.

All data is synthetic, including the corrupted messages and the model replies. It is deliberately
skewed: one sender, one mailbox and one redelivered mail each account for a large share of the rows.
"""

import random
from pathlib import Path

from lurewatch.lexicon import DICTIONARIES, FACTOR_NAMES
from tests.support import (
    PHISHING_TEXT,
    BENIGN_TEXT,
    at,
    make_model_response,
    mail,
    make_reply_json,
    write_rows,
)

MAIL_COUNT = 400

SENDERS = [
    *["Parcel Desk <bulk@post.example>", '"PARCEL DESK" <BULK@Post.example>'] * 4,
    "Parcel Desk <thief@evil.example>",
    "Tie <a@one.example>",
    "tie <a@two.example>",
    '"ceo@home.example <ceo@home.example>" < x@decoy.example > <',
    " bare@home.example ",
    *(f"user{n}@site{n % 3}.example" for n in range(6)),
    "",
    "<>",
    "two@at@signs.example",
    "wide\N{NO-BREAK SPACE}space@home.example",
    "Unclosed <who@home.example",
    "@home.example",
]

# Synthetic links, one of which contains a fake username and password.
LINKS = [
    "https://portal.example/login?next=1",
    "http://user:pw@Portal.EXAMPLE:8443/VERIFY).",
    "(https://docs.example/it's)",
    "https://docs.example.,;",
    "HTTPS://shouting.example/login",
    "http://:80/no-host",
    "http://",
    "https://cut.example\N{IDEOGRAPHIC SPACE}/account",
    "https://a.example/x\x1flogin",
    '<a href="https://markup.example/?a=1&amp;b=2#top">',
    "https://outer.example/?to=http://inner.example/reset",
]

FILLERS = [
    "three audit teams in the center",
    "\N{BELL}\N{PARTY POPPER}" * 12,
    "\N{MATHEMATICAL BOLD SMALL A}hr",
    "ÉTÉ ПРИВЕТ straße",
    "act\N{NO-BREAK SPACE}now ur\N{ZERO WIDTH SPACE}gent",
    "\r\n\t \N{EM SPACE}" * 6,
    "under_bank 7irs Parcel Desk",
    "it's 100% ${odd} \\n",
    BENIGN_TEXT,
]

DATE_HEADERS = [
    "Mon, 03 Mar 2025 00:00:00 +0000",
    "  sun,  2 MAR 2025 18:30 -0530 (local) ",
    "3 Mar 2025 01:00:00 UT",
    "Fri, 3 Mar 2025 09:00:00 gmt",
    "3 Mar 2025 18:00:00 +1800",
    "3 Mar 2025 18:00:00 +1801",
    "30 Feb 2025 10:00:00 +0000",
    "29 Feb 2024 10:00:00 UTC",
    "3 Mar 2025 24:00:00 +0000",
    "3 Mar 2025 10:00:60 +0000",
    "1 Jan 1900 00:30:00 +0100",
    "31 Dec 1899 10:00:00 +0000",
    "1 Jan 2999 00:00:00 +0000",
    "3 Mar 2025 10:00:00",
    "3 Mar 2025 10:00:00 +0000\n",
    "soon",
    " ",
    "",
    None,
]

ATTACHMENTS = [
    None,
    {"filename": None, "mime_type": "text/plain"},
    {"filename": "Invoice.PDF.Exe", "mime_type": "Application/X-MSDownload"},
    {"filename": "trailing.", "mime_type": None},
    {"filename": "README", "mime_type": ""},
    {"filename": ".profile", "mime_type": "text/plain"},
]

RISKY_REPLY = make_reply_json(
    claimed_identity="ACCOUNT office",
    requested_action="Click",
    urgency_signals=["unknown"],
    authority_signals=["Bank", "Bank"],
    payload_targets=["PORTAL.example", "", "https://invented.example/login"],
)

# Synthetic model replies mapped to their expected status.
REPLY_STATUSES = {
    RISKY_REPLY: "valid",
    make_reply_json(
        urgency_signals=["n", "ow"], claimed_identity="", authority_signals=[""]
    ): "valid",
    f"Sure.\n```\nhm\n```\n```json\n{RISKY_REPLY}\n``` bye": "valid",
    f"```\N{NO-BREAK SPACE}{make_reply_json(extra={'a': [1e9]})}": "valid",
    '{"claimed_identity": 5, '
    + make_reply_json(requested_action="\N{BELL} open")[1:]: "valid",
    '{"note": {"a": 1, "a": 2}, ' + make_reply_json()[1:]: "valid",
    make_reply_json()[:-1] + ', "claimed_identity": 5}': "wrong_type",
    make_reply_json()[:-1] + ', "claimed_identity": {"a": 1, "a": 2}}': "wrong_type",
    make_reply_json(requested_action=True): "wrong_type",
    make_reply_json(urgency_signals=None): "wrong_type",
    make_reply_json(urgency_signals="[]"): "wrong_type",
    make_reply_json(urgency_signals=["now", None]): "wrong_type",
    make_reply_json(authority_signals=[None]): "wrong_type",
    make_reply_json(payload_targets=["a", 1]): "wrong_type",
    make_reply_json(payload_targets=[[]]): "wrong_type",
    make_reply_json().replace("claimed_identity", "Claimed_Identity"): "missing_key",
    "{}": "missing_key",
    f"[{make_reply_json()}]": "not_object",
    "null": "not_object",
    '"text"': "not_object",
    f"{make_reply_json()} Done.": "not_json",
    f"{make_reply_json()}, {make_reply_json()}": "not_json",
    f"{make_reply_json()}]": "not_json",
    make_reply_json()[:-1] + ",}": "not_json",
    make_reply_json()[:-9]: "not_json",
    make_reply_json().replace('"', "'"): "not_json",
    make_reply_json(extra=float("nan")): "not_json",
    f"```JSON\n{make_reply_json()}\n```": "not_json",
    "```json\n```": "empty",
    " \n": "empty",
    None: "empty",
}

# Synthetic messages, most of them deliberately malformed.
MESSAGES = {
    "plain": f"From: Ann <ann@home.example>\nSubject: Hi\nDate: 3 Mar 2025\n\n{PHISHING_TEXT}\n".encode(),
    "odd_headers": (
        b"From bounce Mon\r\nSUBJECT: =?utf-8?q?caf=C3?=\r\n =?UTF-8?B?qQ==?= and\r\n\tmore \r\n"
        b"subject: second\r\nfrom: =?iso-8859-1?Q?Ren=E9_M?= <r@home.example>\r\nReply-To:\r\n"
        b"Content-Transfer-Encoding: Quoted-Printable\r\n\r\ncl=\r\nick caf=E9\r\n"
    ),
    "single_html": b'Content-Type: TEXT/HTML\n\n<a href="https://a.example/login">in</a>',
    "alternative": (
        b'From: a@b.example\nContent-Type: Multipart/Alternative; BOUNDARY="b"\n\npreamble\n'
        b"--b\nContent-Type: text/plain\n\n\n--b \nContent-Type: text/html\n\n"
        b'<STYLE>x</style>--b\n--bb<br/><a href="https://a.example/reset?x&amp;y">go</a> &lt;\n'
        b"https://b.example/seen.\n--b--\nepilogue\n--b\n\nlate"
    ),
    "attachments": (
        b"From: a@b.example\nContent-Type: multipart/mixed; boundary=m\n\n"
        b"--m\nContent-Type: image/PNG; name=logo.png\nContent-Disposition: attachment\n\nx\n"
        b"--m\nContent-Type: image/png\nContent-Disposition: Attachment; filename=no.png\n\nx\n"
        b'--m\nContent-Type: image/png\nContent-Disposition: inline; filename="attachment"\n\nx\n'
        b"--m\nContent-Type: image/png\nContent-Disposition: attachment\n\nx\n"
        b"--m\nContent-Disposition: attachment; filename*0*=utf-8''re%C3%A7u; filename*1=.TXT\n"
        b"Content-Transfer-Encoding: base64\n\ndXJn\nZW50IQ\n--m\n\nthe real body\n--m--"
    ),
    "enclosed": (
        b"From: outer@b.example\r\nContent-Type: multipart/mixed; boundary=o\r\n\r\n--o\r\n"
        b"Content-Type: message/rfc822\r\nContent-Disposition: attachment; filename=fwd.eml\r\n\r\n"
        b"From: inner@b.example\r\nSubject: inner\r\n"
        b"Content-Type: multipart/mixed; boundary=i\r\n\r\n--i\r\n\r\ncut off\r\n\r\n"
    ),
    "no_text": (
        b"From: a\nContent-Type: multipart/mixed; boundary=b\n\n--b\nContent-Type: a/b\n\nx\n--b--"
    ),
    "boundary_missing": b"From: a\nContent-Type: multipart/mixed; boundary=gone\n\n<b>text</b>\n",
    "boundary_undeclared": b"From: a\nContent-Type: multipart/mixed\n\n--b\n\ntext\n",
    "no_blank_line": b"From: a\nthe body starts here\nSubject: not a header\n",
    "no_headers": b"Just words.\n\nMore words.",
    "junk": b"\xff\xfe\x01 \x80ok\xef\xbf\xbd\x1b1",
    "empty": b"",
}

_MBOX_FROM_LINE = b"From someone Mon Mar  3 00:00:00 2025\n"

MBOX_ARCHIVES = [
    b"\n".join(
        _MBOX_FROM_LINE + raw for name, raw in MESSAGES.items() if name != "odd_headers"
    ),
    b"\n \n" + _MBOX_FROM_LINE + b"From: a\n\nbody\n>From quoted\nFrom here on\nrest\n",
    b"Subject: no envelope\r\n\r\ncaf\xc3\xa9\r\n\r\nFrom b\r\n\r\nhi\n\xffFrom c\n\nlast",
    "\N{NO-BREAK SPACE}\n".encode(),
    b"",
    None,
]

CSV_FILES = [
    'text,label,subtype\n"a, ""b""\r\n\r\nc\\",1, x \n\n\nplain, 0 ,""\n',
    f'\N{BYTE ORDER MARK}\r\nlabel,note,"text"\r\n1,,{PHISHING_TEXT}\r\n"0",n,{BENIGN_TEXT}\r\n1',
    'text,label\n,1\n"",0\n \nword,yes\nword,2\nword,1,\nsix" tall,0\n"open,1\nrest',
    "text,label",
    "text,Label\nword,1\n",
    "label\n1\n",
    "\n\n",
    "",
    None,
]

WEIGHT_PROFILES = {
    "heavy": [60, 60, 60, 2**31 - 1, 2**31 - 1],
    "negative": [25, -30, 0, 15, 51],
    "same_as_negative": [25, -30, 0, 15, 51],
    "blank": [25, None, 20, 15, 10],
    "short": [25, 30],
}

CUSTOM_FACTORS = [
    ("Zeta", "body_text", ["ÉTÉ", "", None, "100% ${odd} \\n"], 90),
    ("alpha", "sender", ["@POST.example"], -45),
    ("file", "filename", [".exe", "readme."], 5),
    ("port", "link", [":8443", "login?next=1 http"], 7),
    ("quote", "subject", ["it's"], 1),
    ("reply", "reply_to", [" "], 0),
    ("no_terms", "subject", None, 5),
    ("only_blanks", "subject", ["", None], 5),
    ("no_weight", "subject", ["a"], None),
    ("wrong_field", "Subject", ["a"], 5),
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all standard tables and return the output directory path."""
    for name, rows in generate_edge_case_tables().items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    time_offsets = {mail_id: _random_time_offset(rng) for mail_id in range(MAIL_COUNT)}
    mails = [
        _random_mail(rng, mail_id, seconds) for mail_id, seconds in time_offsets.items()
    ]
    responses = [
        _random_model_response(rng, response_id, time_offsets)
        for response_id in range(500)
    ]
    contents = [*MESSAGES.values(), None] * 3
    return {
        "mails": _add_duplicates(rng, mails),
        "model_responses": _add_duplicates(rng, responses),
        "verdicts": [_random_verdict(rng, verdict_id) for verdict_id in range(400)],
        "train_texts": [_random_labelled_text(rng, 1000 + n) for n in range(120)],
        "test_texts": [_random_labelled_text(rng, MAIL_COUNT + n) for n in range(80)],
        "eml_files": [
            {
                "mail_id": n,
                "path": f"drop/{n % 11}",
                "modified_at": at(n * 7 % 4),
                "content": raw,
            }
            for n, raw in enumerate(contents)
        ],
        "mbox_files": [
            {"mbox_id": n, "path": f"box/{n}", "modified_at": at(n), "content": raw}
            for n, raw in enumerate(MBOX_ARCHIVES)
        ],
        "dataset_files": [
            {"dataset_id": n, "path": f"sets/{n}", "content": text}
            for n, text in enumerate(CSV_FILES)
        ],
        "weight_profiles": [
            {"profile": profile, "factor": factor, "weight": weight}
            for profile, weights in WEIGHT_PROFILES.items()
            for factor, weight in [
                *zip(FACTOR_NAMES, weights, strict=False),
                ("Payload_Links", 9),
            ]
        ],
        "custom_factors": [
            dict(zip(("factor", "field_name", "terms", "weight"), row, strict=True))
            for row in CUSTOM_FACTORS
        ],
        "pages": [
            {"page_id": n, "html": _random_html(rng) if n else None} for n in range(200)
        ],
        "mail_arrivals": [
            _random_arrival(rng, arrival_id, time_offsets) for arrival_id in range(700)
        ],
        "held_mails": [],
    }


def _random_time_offset(rng: random.Random) -> float:
    """Return an offset in seconds on a coarse grid, so ties and exact-threshold gaps are common."""
    day = rng.choice([0, 0, 0, 0, 1, 7, 9])
    return day * 86400 + rng.randrange(50) * 600 + rng.choice([0, 0, 0, 1e-6, 299.5])


def _random_text(rng: random.Random, fragment_limit: int) -> str:
    pools = [*DICTIONARIES.values(), FILLERS, LINKS]
    words = (
        rng.choice(rng.choice(pools)) for _ in range(rng.randrange(fragment_limit))
    )
    return " ".join(word.upper() if rng.random() < 0.1 else word for word in words)


def _random_mail(rng: random.Random, mail_id: int, seconds: float) -> dict:
    return mail(
        mail_id,
        _random_text(rng, 9),
        seconds,
        mailbox_id=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
        sender=rng.choice(SENDERS),
        reply_to=rng.choice([None] * 200 + SENDERS),
        return_path=rng.choice([None, *SENDERS]),
        subject=rng.choice([None, "", " ", "act", _random_text(rng, 3), "it's"]),
        date_header=rng.choice(DATE_HEADERS),
        attachments=rng.choices(ATTACHMENTS, k=rng.choice([0, 0, 1, 4])),
    )


def _random_model_response(
    rng: random.Random, response_id: int, time_offsets: dict[int, float]
) -> dict:
    mail_id = 3 if rng.random() < 0.15 else rng.randrange(MAIL_COUNT + 100)
    return make_model_response(
        response_id,
        mail_id,
        rng.choice([*REPLY_STATUSES, *[RISKY_REPLY, make_reply_json()] * 8]),
        time_offsets.get(mail_id, 0)
        + rng.choice([-1e-6, 0, 5, 5, 900, 900.000001, 90000]),
        model_name=rng.choice(["small", "Small", "(unknown)", None]),
        attempt=rng.randint(1, 3),
        latency_ms=rng.choice([None, 10, 2**31 - 1]),
        error_code=rng.choice([None, None, None, None, "timeout", ""]),
    )


def _random_arrival(
    rng: random.Random, arrival_id: int, time_offsets: dict[int, float]
) -> dict:
    mail_id = 3 if rng.random() < 0.3 else rng.randrange(MAIL_COUNT + 20)
    on_time_batch = min(int(time_offsets.get(mail_id, 0) // 27_000), 2)
    return {
        "arrival_id": arrival_id,
        "mail_id": mail_id,
        "batch_no": on_time_batch + rng.choice([0, 0, 1]),
    }


def _random_verdict(rng: random.Random, verdict_id: int) -> dict:
    return {
        "verdict_id": verdict_id,
        "mail_id": 5 if rng.random() < 0.2 else rng.randrange(MAIL_COUNT + 20),
        "decided_at": at(rng.randrange(5) * 7200),
        "label": rng.choice([0, 0, 1, 1, 1, None, 2]),
        "subtype": rng.choice([None, "invoice"]),
    }


def _random_labelled_text(rng: random.Random, text_id: int) -> dict:
    label = rng.choice([0, 1] * 6 + [None, -1, 2])
    return {
        "text_id": text_id,
        "text": rng.choice(
            [None, "", "?!", PHISHING_TEXT, *[_random_text(rng, 12)] * 12]
        ),
        "label": label,
        "subtype": rng.choice(
            [None, "", "invoice", "Invoice ", "a|b", f"only {label}"]
        ),
    }


def _random_html(rng: random.Random) -> str:
    tags = ["<script>", "</SCRIPT>", "<Style a=1>", "</style>", "<BR \n/>", "<br x>"]
    tags += ["<", ">", "<>"]
    return "".join(
        rng.choices([*tags, "&amp;", "text\n", "\N{BELL}"], k=rng.randrange(10))
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=30) + [rows[3]] * (len(rows) // 2)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
