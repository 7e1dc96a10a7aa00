"""DuckDB SQL fragments shared by the ``*_SQL`` query constants."""


def strip_markup(expr: str) -> str:
    return f"translate(replace(replace({expr}, 'Document', ''), 'tags=', ''), ',[]{{}}', '')"


def distinct_non_blank(array_expr: str) -> str:
    """Build an expression that deduplicates an array and drops nulls and empty strings."""
    return f"coalesce(list_distinct([x FOR x IN {array_expr} IF x <> '']), [])"


def folded(expr: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({expr})), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')"


def lines(source: str = "games") -> str:
    """Build a subquery that concatenates each game's tags into ``line``, dropping empty lines."""
    joined_tags = "array_to_string([coalesce(x, 'null') FOR x IN tags], ' ')"
    return f"(SELECT *, rtrim({strip_markup(joined_tags)}, ' ') AS line FROM {source} WHERE line <> '')"


def words(source: str = "games") -> str:
    """Build a subquery with one row per game and word occurrence, in column ``tag``."""
    return f"(SELECT *, unnest(string_split(line, ' ')) AS tag FROM {lines(source)})"


def pairs(role: str, source: str = "games") -> str:
    """Build a subquery that explodes each game into studio-tag pairs, keeping duplicates."""
    return f"""(
        SELECT g.* EXCLUDE ({role}), s.name AS {role}, t.tag
        FROM {source} g, unnest(g.{role}) s(name), unnest(g.tags) t(tag)
        WHERE s.name <> '' AND NOT coalesce(list_contains(g.developer, ''), false))"""


def pair_totals(role: str, source: str = "games") -> str:
    return f"(SELECT {role}, tag, count(*) AS count FROM {pairs(role, source)} GROUP BY ALL)"


def members(array_column: str, alias: str) -> str:
    """Build a subquery with one row per ``game_id`` and distinct non-empty element (``alias``)."""
    return f"(SELECT game_id, unnest({distinct_non_blank(f'g.{array_column}')}) AS {alias} FROM games g)"


def _string_list(field: str) -> str:
    return f"""
        CASE WHEN json_type(document, '$.{field}') = 'ARRAY' THEN document ->> '$.{field}[*]'
             WHEN json_type(document, '$.{field}') NOT IN ('NULL', 'OBJECT')
             THEN [document ->> '$.{field}'] END AS {field}"""


WORD_TOTALS = f"(SELECT tag, count(*) AS count FROM {words()} GROUP BY ALL)"

GAME_TAGS = members("tags", "tag")

# The raw documents, with ``document`` null unless the payload is a JSON object.
PARSED_DOCUMENTS = """(
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                   THEN try_cast(payload AS JSON) END AS document
    FROM game_docs)"""

DECODED_DOCUMENTS = f"""(
    SELECT *, {_string_list("developer")}, {_string_list("publisher")}, {_string_list("tags")}
    FROM {PARSED_DOCUMENTS})"""

# The catalog after applying the full change feed.
CURRENT_GAMES = """(
    SELECT game_id, developer, publisher, tags, change_id FROM (
        SELECT * FROM game_changes
        WINDOW latest_first AS (PARTITION BY game_id ORDER BY changed_at DESC, change_id DESC)
        QUALIFY row_number() OVER latest_first = 1)
    WHERE op <> 'delete'
    UNION ALL
    SELECT game_id, developer, publisher, tags, NULL
    FROM games ANTI JOIN game_changes USING (game_id))"""
