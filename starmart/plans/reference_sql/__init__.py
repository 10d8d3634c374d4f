"""DuckDB SQL stating what each query returns, one file per query.

The statements read the source tables registered as views under their own
names (card_transactions, card_transaction_feed, user_dim_prior) and are
written the long way round (real joins and weekday arithmetic) so that they
check the jobs' shortcuts rather than repeat them. Files that start with the
line ``-- uses the mart tables`` are completed with the mart's tables as
common table expressions (``mart_ctes.sql.part``). Tests compare each job
with its statement.
"""

from __future__ import annotations

from importlib import resources

_MART_MARKER = "-- uses the mart tables\n"


def _complete(text: str, mart: str) -> str:
    if not text.startswith(_MART_MARKER):
        return text
    body = text[len(_MART_MARKER):]
    return mart + body if body.lstrip().startswith(",") else mart + body


def reference_sql() -> dict[str, str]:
    """Statement name -> SQL text, for every statement in this folder."""
    folder = resources.files(__package__)
    mart = folder.joinpath("mart_ctes.sql.part").read_text(encoding="utf-8")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = _complete(entry.read_text(encoding="utf-8"), mart)
    return dict(sorted(out.items()))
