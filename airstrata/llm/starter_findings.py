"""Labelled findings to bootstrap a secret scanner until a team has labelled its own.

Every value is synthetic: it is derived from a hash of the row id or built from dictionary words.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstrata.llm.secret_scan import DICTIONARY

# Context that precedes a value.
SECRET_PREFIXES = (
    'password = "',
    "password=",
    "DB_PASSWORD: ",
    'token = "',
    "?access_token=",
    '"apiKey": "',
    "SECRET_KEY=",
    "Authorization: Bearer ",
)
BENIGN_PREFIXES = (
    "commit ",
    "sha256:",
    "checksum = ",
    '"id": "',
    "revision ",
    "ETag: ",
    "build ",
)
PROSE_PREFIXES = (
    "",
    "and then ",
    "as seen in ",
    "use ",
    "it was (",
    "my key is ",
    "the hash of ",
)
SUFFIXES = (
    "",
    '"',
    '",',
    " and so on",
    ".",
    " # do not share",
    " is the id",
    " is the token",
)
PLACEHOLDERS = ("<%s>", "$%s", "{{%s}}", "[%s]")

GENERIC_PATHS = ("", "web", "forum/post", "src/main.py", "notes.txt")
PRODUCTION_PATHS = (
    *GENERIC_PATHS,
    ".env",
    "deploy/values.yaml",
    "app/settings.py",
    "docs/setup.md",
)
SAMPLE_PATHS = (
    *GENERIC_PATHS,
    "tests/test_login.py",
    "README.md",
    "package-lock.json",
    "config.yaml",
)


def generate_starter_findings(spark: SparkSession, num_rows: int = 6_000) -> DataFrame:
    """Generate deterministic findings with `path`, `before`, `value`, `after` and `is_secret`."""

    def truncate_sql(expr: str, min_length: int, max_length: int) -> str:
        return f"left({expr}, {min_length} + pmod(hash(id, 'size'), {max_length - min_length + 1}))"

    def word_sql(salt: int) -> str:
        return _random_choice_sql(DICTIONARY, f"word {salt}")

    secret_or_prose = (*SECRET_PREFIXES, *PROSE_PREFIXES)
    benign_or_prose = (*BENIGN_PREFIXES, *PROSE_PREFIXES)
    uuid_sql = (
        "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
    )
    secret_templates = (
        ("'AKIA' || upper(left(letters, 16))", secret_or_prose),
        (
            "'AKIA' || upper(left(translate(letters, 'abcdefghij', '0123456789'), 16))",
            PROSE_PREFIXES,
        ),
        (
            f"{_random_choice_sql(('ghp_', 'sk_live_', 'xoxb-', 'AIza'))} || {truncate_sql('letters', 24, 40)}",
            secret_or_prose,
        ),
        (truncate_sql("base64", 28, 64), secret_or_prose),
        (truncate_sql("hex", 16, 64), SECRET_PREFIXES),
        (f"upper({truncate_sql('hex', 16, 64)})", SECRET_PREFIXES),
        (
            f"{truncate_sql('letters', 8, 20)} || {_random_choice_sql(('', '!', '#$', '*%&'))}",
            SECRET_PREFIXES,
        ),
        (
            f"'-----BEGIN PRIVATE KEY-----' || {truncate_sql('repeat(base64, 30)', 60, 1700)}",
            PROSE_PREFIXES,
        ),
    )
    benign_templates = (
        (truncate_sql("hex", 16, 64), benign_or_prose),
        (f"upper({truncate_sql('hex', 16, 64)})", benign_or_prose),
        (uuid_sql, benign_or_prose),
        (
            f"{word_sql(1)} || initcap({word_sql(2)}) || initcap({word_sql(3)}) || id % 99",
            secret_or_prose + benign_or_prose,
        ),
        (
            f"upper(concat_ws('_', {word_sql(1)}, {word_sql(2)}, {word_sql(3)}, id % 9))",
            secret_or_prose,
        ),
        (
            f"concat_ws({_random_choice_sql('/-_')}, {word_sql(1)}, {word_sql(2)}, id % 2030, {word_sql(3)})",
            benign_or_prose,
        ),
        (
            f"concat_ws({_random_choice_sql(('', '_', '-', '.'))}, {word_sql(1)}, {word_sql(2)})",
            SECRET_PREFIXES,
        ),
        (
            f"format_string({_random_choice_sql(PLACEHOLDERS)}, upper({word_sql(1)}))",
            secret_or_prose,
        ),
        (f"repeat({_random_choice_sql('x*0X')}, 6 + id % 27)", SECRET_PREFIXES),
        (f"upper({word_sql(1)}) || '-' || abs(xxhash64(id))", benign_or_prose),
    )
    struct_exprs = [
        f"named_struct('path', {_random_choice_sql(paths, 'path')}, 'before', {_random_choice_sql(prefixes, 'before')}, "
        f"'value', {value_sql}, 'after', {_random_choice_sql(SUFFIXES, 'after')}, 'is_secret', {label})"
        for templates, paths, label in (
            (secret_templates, PRODUCTION_PATHS, True),
            (benign_templates, SAMPLE_PATHS, False),
        )
        for value_sql, prefixes in templates
    ]
    return (
        spark.range(num_rows, numPartitions=1)
        .selectExpr("id", "sha2(string(id), 512) AS hex")
        .selectExpr("*", "left(base64(unhex(hex)), 72) AS base64")
        .selectExpr("*", "translate(base64, '+/', '') AS letters")
        .selectExpr(
            f"inline(slice(array({', '.join(struct_exprs)}), int(id % {len(struct_exprs)}) + 1, 1))"
        )
    )


def _random_choice_sql(choices: Sequence[str], salt: str = "form") -> str:
    literals = ", ".join(f"'{choice}'" for choice in choices)
    return f"array({literals})[pmod(hash(id, '{salt}'), {len(choices)})]"
