"""Database sinks over JDBC (needs the database's driver jar on the classpath).

* :func:`append_batch` copies a micro-batch from a staging table and records its id
  in a journal, both in one transaction of the database, so a replayed batch is
  skipped - appends without a key stay exactly-once.
* :func:`upsert_batch` writes the batch to a staging table and merges it into
  the target on the key columns with one statement run by the
  database; rows whose order column is not newer than the stored one are left
  alone, so replays never move a key back.

Connection details are arguments; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JOURNAL = "applied_batches"


def _connection(spark: SparkSession, url: str, props: dict):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def _execute(spark: SparkSession, url: str, props: dict, statements: list[str]) -> None:
    """Run all statements in one transaction."""
    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        stmt.close()
        conn.commit()
    finally:
        conn.close()  # without a commit, this rolls back


def _already_applied(spark: SparkSession, url: str, props: dict, job: str, batch_id: int) -> bool:
    # appending no rows makes the journal where there is none yet
    spark.createDataFrame([], "job string, batch_id long").write.jdbc(url, JOURNAL, mode="append", properties=props)
    query = f"(SELECT batch_id FROM {JOURNAL} WHERE job = {_text(job)} AND batch_id = {int(batch_id)}) j"
    return not spark.read.jdbc(url, query, properties=props).isEmpty()


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def append_statements(table: str, staging: str, columns: list[str], job: str, batch_id: int) -> list[str]:
    """Statements that add the staged rows and record the batch; run them in one transaction."""
    names = ", ".join(columns)
    return [f"INSERT INTO {JOURNAL} (job, batch_id) VALUES ({_text(job)}, {int(batch_id)})",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}"]


def append_batch(df: DataFrame, batch_id: int, url: str, table: str, props: dict,
                 job: str = "append") -> None:
    """Insert every row of the batch once, however often the batch is delivered."""
    spark = df.sparkSession
    if _already_applied(spark, url, props, job, batch_id):
        return
    staging = f"{table}_appended"
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    _execute(spark, url, props, append_statements(table, staging, df.columns, job, batch_id))


def upsert_statement(url: str, table: str, staging: str, columns: list[str], keys: list[str], order: str) -> str:
    """One statement that merges the staged rows into ``table`` in the dialect of the database at ``url``.

    MySQL and MariaDB have no ``MERGE``; there, ``table`` needs a unique index on ``keys``.
    """
    names = ", ".join(columns)
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        # assignments run from left to right, so the order column, which the others look at, goes last
        changed = [c for c in columns if c not in keys and c != order] + [order]
        # the staged table has the same columns, so those of the target are named with their table
        newer = f"{table}.{order} IS NULL OR VALUES({order}) > {table}.{order}"
        sets = ", ".join(f"{table}.{c} = IF({newer}, VALUES({c}), {table}.{c})" for c in changed)
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED AND (t.{order} IS NULL OR s.{order} > t.{order}) THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def upsert_batch(df: DataFrame, batch_id: int, url: str, table: str, keys: list[str],
                 order: str, props: dict) -> None:
    """Merge one row per key into ``table``, never replacing a newer row with an older one."""
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    _execute(df.sparkSession, url, props, [upsert_statement(url, table, staging, df.columns, keys, order)])
