"""Reference implementations of the plans in plain DuckDB SQL over the dataset's tables.

``NAME.sql`` corresponds to the plan of that name. The queries favour clarity over performance, and the
tests compare each plan with its query. For approximate and ML plans, a file named after its content computes
the exact values used to evaluate the plan. Any query may reference the shared CTEs below as tables.
"""

import re
from importlib import resources

# In dependency order: each CTE references only earlier ones.
SHARED_CTES = (
    "body_members",
    "sent_fields",
    "checked_messages",
    "timed_messages",
    "english_messages",
    "status_fields",
    "published_posts",
    "post_tags",
    "post_mentions",
    "post_words",
    "good_csv_lines",
    "cleaned_tweets",
    "tweet_words",
    "top_terms",
)


def load_statement(name: str) -> str:
    """Load the named SQL statement, including the shared CTEs it needs."""
    return prepend_shared_ctes(_read_sql_file(name))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    ctes: list[str] = []
    for cte_name in reversed(SHARED_CTES):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{cte_name} AS (\n{_read_sql_file(cte_name)})")
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes), query)
        if ctes
        else query
    )


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
