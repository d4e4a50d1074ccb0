"""Common table expressions shared by the queries' SQL definitions (DuckDB dialect)."""

EDGES = """
edges AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"""

DEGREES = """
degrees AS (
    SELECT node, count(*) FILTER (incoming) AS in_degree,
           count(*) FILTER (NOT incoming) AS out_degree
    FROM (SELECT dst AS node, true AS incoming FROM edges UNION ALL SELECT src, false FROM edges)
    GROUP BY node)"""

NEIGHBOURS = """
neighbours AS (
    SELECT src, dst FROM edges WHERE src <> dst
    UNION SELECT dst, src FROM edges WHERE src <> dst)"""

PARSED_LINES = r"""
fields AS (
    SELECT line_id, file_name, regexp_split_to_array(line, '[ \t\v\f\r\n]+') AS field
    FROM edge_lines),
ids AS (
    SELECT line_id, file_name,
           try_cast(regexp_extract(field[1], '^[+-]?[0-9]+$') AS BIGINT) AS a,
           try_cast(regexp_extract(field[2], '^[+-]?[0-9]+$') AS BIGINT) AS b
    FROM fields),
parsed AS (
    SELECT line_id, file_name, a IS NOT NULL AND b IS NOT NULL AS is_valid,
           if(b IS NULL, NULL, a) AS src, if(a IS NULL, NULL, b) AS dst
    FROM ids)"""

LINE_EDGES = f"""{PARSED_LINES},
edges AS (SELECT DISTINCT src, dst FROM parsed WHERE is_valid)"""

RUNS = """
runs AS (
    SELECT run_date, node, max(score) AS rank,
           dense_rank() OVER (ORDER BY run_date DESC) AS age,
           row_number() OVER (PARTITION BY run_date ORDER BY max(score) DESC, node) AS position
    FROM prior_scores
    WHERE node IS NOT NULL AND isfinite(score) AND score > 0
    GROUP BY run_date, node),
latest AS (SELECT node, rank, position FROM runs WHERE age = 1),
previous AS (SELECT node, rank, position FROM runs WHERE age = 2)"""

CONTRIBUTIONS = """
contributions AS (
    SELECT src, dst, rank / count(*) OVER (PARTITION BY src) AS contribution
    FROM edges JOIN latest ON src = node)"""

CHANGES = """
changes AS (
    SELECT DISTINCT event_id, src, dst, event_type = 'follow' AS live,
           epoch_us(event_time) AS micros, epoch_us(logged_at) AS logged_micros
    FROM follow_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
      AND event_type IN ('follow', 'unfollow')),
follows AS (SELECT * FROM changes WHERE live)"""

CURRENT_EDGES = """
deciding AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY micros DESC, event_id DESC) = 1),
current_edges AS (
    SELECT src, dst, micros FROM deciding WHERE live
    UNION ALL SELECT src, dst, NULL FROM edges ANTI JOIN deciding USING (src, dst))"""

SEEDS = """
seeds AS (
    SELECT DISTINCT topic, node FROM topic_leaders
    WHERE topic IS NOT NULL AND node IN (SELECT src FROM edges UNION SELECT dst FROM edges))"""


def build_backlinks_sql(edges: str, columns: str = "dst AS src, src AS dst") -> str:
    """Build a query that selects the backlinks of the given edge table."""
    return (
        f"SELECT {columns} FROM {edges} e WHERE e.dst NOT IN (SELECT src FROM {edges})"
    )


def ranking(
    name: str = "ranks",
    edges: str = "edges",
    *,
    backlinks: bool = True,
    tolerance: float = 30,
    max_iter: int = 25,
    reset: float = 0.15,
    weight: str = "1",
    start: str = "1",
) -> str:
    """Build the CTEs that rank the nodes of an edge table, for use after ``WITH RECURSIVE``.

    Defines ``<name>(node, rank)``, its top ten ``<name>_top`` and ``<name>_stop(iteration)``. Also
    defines ``<name>_steps`` and ``<name>_trace``, which run to ``max_iter`` regardless of tolerance.
    """
    backlinks_sql = (
        f"UNION ALL {build_backlinks_sql(edges, f'dst, src, {weight}')}"
        if backlinks
        else ""
    )
    return f"""
{name}_links AS MATERIALIZED (
    SELECT *, sum(weight) OVER (PARTITION BY src) AS total
    FROM (SELECT src, dst, {weight} AS weight FROM {edges} {backlinks_sql})),
{name}_steps(iteration, node, rank) AS (
    SELECT DISTINCT 0, src, ({start})::DOUBLE FROM {name}_links
    UNION ALL
    SELECT iteration + 1, dst, {reset} + (1 - {reset}) * sum(rank * weight / total)
    FROM {name}_steps JOIN {name}_links ON node = src
    WHERE iteration < {max_iter}
    GROUP BY iteration, dst),
{name}_trace AS (
    SELECT iteration, max(abs(coalesce(rank, 0) - coalesce(earlier, 0))) AS delta,
           count(rank) AS n_ranked
    FROM {name}_steps
    FULL JOIN (SELECT iteration + 1 AS iteration, node, rank AS earlier FROM {name}_steps)
        USING (iteration, node)
    WHERE iteration BETWEEN 1 AND {max_iter}
    GROUP BY iteration),
{name}_stop AS (
    SELECT min(iteration) AS iteration FROM {name}_trace
    WHERE delta < {tolerance} OR iteration = {max_iter} OR n_ranked = 0),
{name} AS (SELECT node, rank FROM {name}_steps JOIN {name}_stop USING (iteration)),
{name}_top AS (
    SELECT row_number() OVER (ORDER BY round(rank, 9) DESC, node)::INT AS position, node, rank
    FROM {name} QUALIFY position <= 10)"""


BOTH_RANKINGS = f"{ranking('repaired')}, {ranking('plain', backlinks=False)}"
