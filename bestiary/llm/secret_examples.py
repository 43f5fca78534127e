"""Generate synthetic credentials and hard negatives to train the secret model on formats missing from a corpus."""

import random
import string
import uuid
from collections.abc import Iterator, Sequence

_BASE62 = string.ascii_letters + string.digits
# Publicly documented token prefixes of common services.
_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk-",
    "sk_live_",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
    "",
)
_SECRET_KEYS = (
    "pwd=",
    "pass: ",
    "passphrase = '",
    "auth: ",
    "access_key = ",
    'credential="',
    "Bearer ",
    "://bob:",
)
_NON_SECRET_KEYS = (
    "key: ",
    "key = '",
    "author: ",
    "passes = ",
    "auth: ",
    "tokenizer = ",
    "keyword=",
)
_WORDS = (
    "user name file data value index server client request handler config default example image report table "
    "buffer string object parser window update release backup primary enabled required unknown management"
).split()


def generate_synthetic_findings(
    contexts: Sequence[tuple[str, str]], count: int, seed: int = 0
) -> Iterator[tuple]:
    """Yield `count` credentials and `count` hard negatives in real contexts, as (before, value, after, is_secret)."""
    rng = random.Random(seed)
    snippets = [snippet.strip() for context in contexts for snippet in context] or [""]
    for _ in range(count):
        for is_secret in (True, False):
            # Sample left and right contexts from the same pool so the model learns little from their boundaries.
            before, after = (
                rng.choice(snippets) if rng.random() < 0.9 else "" for _ in range(2)
            )
            before = before + rng.choice("   \n")
            after = rng.choice((" ", " ", "\n", ". ")) + after
            key, value = (
                _generate_credential(rng) if is_secret else _generate_hard_negative(rng)
            )
            closing_delimiter = (
                key[-1]
                if key.endswith(("'", '"'))
                else "@" if key.startswith("://") else ""
            )
            yield before + key, value, closing_delimiter + after, is_secret


def _generate_credential(rng: random.Random) -> tuple[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    if rng.random() < 0.25:
        weak_password = (
            rng.choice(_WORDS).title()
            + random_string(string.digits, 1, 4)
            + random_string("!#$%&*", 0, 2)
        )
        return rng.choice(_SECRET_KEYS), rng.choice(
            (weak_password, random_string(_BASE62 + "!#$%&*", 8, 20))
        )
    alphabet = rng.choice(
        (
            _BASE62,
            _BASE62,
            _BASE62 + "+/",
            _BASE62 + "-_",
            string.ascii_uppercase + string.digits,
        )
    )
    return rng.choice(("", "", rng.choice(_SECRET_KEYS))), rng.choice(
        _PREFIXES
    ) + random_string(alphabet, 20, 64)


def _generate_hard_negative(rng: random.Random) -> tuple[str, str]:
    words = rng.sample(_WORDS, rng.randint(2, 4))
    number = str(rng.randrange(10 ** rng.randint(1, 4)))
    if rng.random() < 0.25:
        placeholders = (
            "${%s}" % "_".join(words).upper(),
            f"<{'-'.join(words)}>",
            "*" * 8,
            "x" * 12,
            "_".join(words),
        )
        return rng.choice(_NON_SECRET_KEYS + _SECRET_KEYS), rng.choice(
            (*placeholders, words[0] + "s")
        )
    benign_values = (
        words[0] + "".join(map(str.title, words[1:])) + rng.choice(("", number)),
        "".join(map(str.title, words)) + rng.choice(("", number)),
        rng.choice("_-").join([*words, number]),
        "_".join([*words, number]).upper(),
        f"/{'/'.join(words)}/v{number}.html",
        f"{words[0]}{number}.{words[1]}.org",
        f"{words[0]}-{rng.randrange(20)}.{rng.randrange(20)}.{number}.tar.gz",
        "20{:02}-{:02}-{:02}T{:02}".format(
            *(rng.randint(1, upper_bound) for upper_bound in (40, 12, 28, 23))
        ),
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    )
    return "", rng.choice(benign_values)
