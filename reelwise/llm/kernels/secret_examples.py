"""Generate labelled token windows from unlabelled texts to train the secret tagger.

Existing secrets are labelled by the regex patterns. To help the tagger generalise beyond those patterns, synthetic
credentials in other well-known formats are injected into the text, along with similar non-secrets as hard negatives.
"""

import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.chain import BEGIN, INSIDE, OUTSIDE, PADDING
from reelwise.llm.kernels.secret_tags import Tokens, find_pattern_spans
from reelwise.llm.kernels.texts import to_code_point_offsets, span_coverage_mask

WINDOW_TOKENS = 16
WINDOWS_PER_KIND = 2

BASE62 = string.ascii_letters + string.digits
# In a template, the placeholder <alphabet:min_length:max_length> expands to a random string.
ALPHABETS = {
    "base62": BASE62,
    "base64": BASE62 + "+/",
    "url64": BASE62 + "-_",
    "capitals": string.ascii_uppercase + string.digits,
    "hex": "0123456789abcdef",
    "digits": string.digits,
    "letters": string.ascii_lowercase,
}
# Templates for publicly documented access token formats and generic keys.
CREDENTIAL_FORMS = [
    "ghp_<base62:36:36>",
    "glpat-<url64:20:20>",
    "xoxb-<digits:11:13>-<base62:24:24>",
    "sk-<base62:32:48>",
    "sk_live_<base62:24:32>",
    "AIza<url64:35:35>",
    "AKIA<capitals:16:16>",
    "eyJ<url64:17:33>.<url64:24:60>.<url64:43:43>",
    "<base64:38:42>==",
    "<base64:40:40>",
    "<base62:16:40>",
    "<hex:32:64>",
    "<hex:16:24>",
]
CONTEXTS = [
    "{}",
    "{}",
    "{},",
    "({})",
    "'{}'",
    "Bearer {}",
    "key: {}",
    "pwd={}",
    "password={}",
    'auth = "{}"',
]
NON_SECRET_FORMS = [
    "20<digits:2:2>-<digits:2:2>-<digits:2:2>T<digits:2:2>:<digits:2:2>",
    "v<digits:1:1>.<digits:1:2>.<digits:1:2>-rc<digits:1:1>",
    "https://<letters:4:9>.example/<letters:3:12>/<digits:2:8>?<letters:1:5>=<letters:2:8>",
    "<letters:3:8>Value<letters:0:4>For<letters:2:6>Name",
    "<letters:3:9>_<letters:3:9> = <digits:1:16>",
    'name = "<letters:4:14>"',
    "key: <letters:3:12>",
    "the bearer of <letters:3:9>",
    "<hex:8:8>-<hex:4:4>-<hex:4:4>-<hex:4:4>-<hex:12:12>",
    "<letters:3:9>.<digits:1:2>@<letters:3:6><digits:0:1>.example",
]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"<(\w+):(\d+):(\d+)>", expand_placeholder, template)


def _insert_randomly(text: str, snippet: str, rng: random.Random) -> str:
    position = text.rfind(" ", 0, rng.randint(0, len(text))) + 1
    return (
        f"{text[:position]}{snippet} {text[position:]}"
        if rng.random() < 0.9
        else f"{text} {snippet}"
    )


def _sample_training_windows(text: str, file_kind: int) -> list[dict]:
    """Augment the text, then sample windows around secrets, hard negatives, numbers and random tokens."""
    rng = random.Random(zlib.crc32(text.encode()))
    credential, non_secret = (
        _fill_template(rng.choice(templates), rng)
        for templates in (CREDENTIAL_FORMS, NON_SECRET_FORMS)
    )
    text = _insert_randomly(
        _insert_randomly(text, non_secret, rng),
        rng.choice(CONTEXTS).format(credential),
        rng,
    )
    credential_start = text.index(credential)
    secrets = [
        (span["start"], span["end"]) for span in find_pattern_spans(pa.array([text]))[0]
    ]

    tokens = Tokens.of(pa.array([text]))
    starts = to_code_point_offsets(tokens.data, tokens.starts)
    is_secret = span_coverage_mask(
        len(text) + 1,
        *np.array([*secrets, (credential_start, credential_start + len(credential))]).T,
    )
    tags = np.where(
        is_secret[starts], np.where(is_secret[starts - 1], INSIDE, BEGIN), OUTSIDE
    )
    tags[(tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE)] = BEGIN

    distractor_starts = [
        text.find(non_secret),
        *(number.start() for number in re.finditer("[0-9]+", text)),
    ]
    strata = [
        np.flatnonzero(tags == BEGIN).tolist(),
        np.searchsorted(starts, distractor_starts).tolist(),
        range(len(tags)),
    ]
    anchors = [
        anchor
        for stratum in strata
        for anchor in rng.sample(stratum, min(WINDOWS_PER_KIND, len(stratum)))
    ]
    valid_starts = np.flatnonzero(tags != INSIDE)
    window_starts = valid_starts[
        np.searchsorted(
            valid_starts, np.maximum(np.array(anchors) - WINDOW_TOKENS // 4, 0), "right"
        )
        - 1
    ]

    features = np.pad(
        np.stack(list(tokens.features(np.array([file_kind])))),
        ((0, 0), (0, WINDOW_TOKENS)),
    )
    tags = np.pad(tags, (0, WINDOW_TOKENS), constant_values=PADDING)
    windows = [
        slice(start, start + WINDOW_TOKENS) for start in np.unique(window_starts)
    ]
    return [
        {
            "features": features[:, window].ravel().tolist(),
            "tags": tags[window].tolist(),
        }
        for window in windows
    ]


def training_windows(texts: pa.Array, file_kinds: pa.Array) -> dict:
    return {
        "windows": list(
            map(
                _sample_training_windows,
                texts.fill_null("").to_pylist(),
                file_kinds.to_pylist(),
            )
        )
    }
