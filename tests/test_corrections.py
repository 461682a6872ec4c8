"""Tests that corrected and redelivered files propagate to the raw and fact tables."""

from __future__ import annotations

from tests.support import (
    BASE_DATE,
    crash_before_commit,
    connect_duckdb,
    days_on,
    in_order,
    read_input,
    collect_sorted_rows,
    write_inputs,
)
from tillstar.definitions import build_definition_sql
from tillstar.models.catalog import Models
from tillstar.plans import queries
from tillstar.plans.loads import load_raw_partitions
from tillstar.plans.restatement import RestatedFacts
from tillstar.schemas import FEEDS
from tillstar.sources.landing import Landing


def expected_fact_rows(input_dir: str) -> dict[tuple[str, str], dict]:
    """Return the rows of both fact tables by (model, key), after each day is overwritten by its latest delivery."""
    with connect_duckdb(input_dir) as connection:
        for feed in FEEDS.values():
            connection.sql(f"""CREATE TABLE loaded_{feed.name} AS FROM {feed.table}
                    WHERE load_date NOT IN (SELECT file_date FROM landing_lines WHERE feed = '{feed.name}')
                    UNION ALL
                    SELECT {feed.header}, load_date FROM ({build_definition_sql("loaded_lines")}) WHERE feed = '{feed.name}';
                    CREATE OR REPLACE VIEW {feed.table} AS FROM loaded_{feed.name}""")
        facts = {
            name: connection.sql(build_definition_sql(name))
            for name in ("fct_sales", "fct_inventory")
        }
        return {
            (name, row[0]): dict(zip(fact.columns, row))
            for name, fact in facts.items()
            for row in fact.fetchall()
        }


def test_change_log_matches_diff_of_full_rebuilds(spark, awkward_dir, tmp_path):
    lines = read_input(awkward_dir, "landing_lines")
    first_deliveries = {
        line[1:3]: line[3] for line in sorted(lines, key=lambda line: -line[3])
    }
    tables = {
        feed.table: read_input(awkward_dir, feed.table) for feed in FEEDS.values()
    }
    uncorrected_lines = [
        line for line in lines if line[3] == first_deliveries[line[1:3]]
    ]
    before = expected_fact_rows(
        write_inputs(tmp_path / "before", **tables, landing_lines=uncorrected_lines)
    )
    after = expected_fact_rows(awkward_dir)

    def build_change_record(key):
        old, new = before.get(key, {}), after.get(key, {})
        logged_columns = [
            "product_key",
            "quantity" if key[0] == "fct_sales" else "units_on_hand",
            "net_amount",
        ]
        change_type = "update" if old and new else "delete" if old else "insert"
        return (
            *key,
            change_type,
            *(row.get(column) for column in logged_columns for row in (old, new)),
        )

    expected = in_order(
        build_change_record(key)
        for key in before | after
        if before.get(key) != after.get(key)
    )
    output_dir = str(tmp_path / "output")
    with crash_before_commit("fact_changes", version=2):
        queries.corrected_file_restatement(spark, awkward_dir, output_dir)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                queries.corrected_file_restatement(spark, awkward_dir, output_dir)
            )
            == expected
            != []
        )


def test_restatement_applies_corrected_overwritten_and_late_files(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    warehouse_dir = str(tmp_path / "warehouse")
    restated = RestatedFacts(spark, warehouse_dir, str(tmp_path / "facts"))

    def write_landing_file(feed, day_offset, *lines, name="part.csv"):
        path = tmp_path / "landing" / feed / str(days_on(day_offset)) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))

    def make_sale_line(transaction_id, qty, time_of_day="10:00", sku="A"):
        return f"{transaction_id},S1,{sku},{qty},1,0,{BASE_DATE}T{time_of_day}:00"

    def load_and_restate():
        for feed in FEEDS.values():
            load_raw_partitions(landing, warehouse_dir, feed)
        restated.update()

    write_landing_file("product_master", 0, "A,Soap,Acme,home_care,1")
    write_landing_file(
        "sales",
        0,
        make_sale_line("beaten", 1),
        make_sale_line("fixed", 1),
        make_sale_line("unlisted", 4, sku="B"),
    )
    write_landing_file(
        "sales", 1, make_sale_line("beaten", 2, "11:00"), make_sale_line("withdrawn", 3)
    )
    write_landing_file("sales", 2, make_sale_line("untouched", 6))
    write_landing_file("inventory", 0, f"S1,A,9,0,{BASE_DATE}", "S1,A,8,0,")
    write_landing_file("inventory", 1, f"S1,A,7,0,{BASE_DATE}", "S1,A,6,0,")
    load_and_restate()
    write_landing_file(
        "product_master",
        0,
        "A,Soap,Acme,home_care,1",
        "B,Gel,Acme,home_care,1",
        name="delivery-2/part.csv",
    )
    write_landing_file(
        "sales",
        0,
        make_sale_line("fixed", 9, "12:00"),
        make_sale_line("added", 5),
        name="late.csv",
    )
    write_landing_file("sales", 1, FEEDS["sales"].header, name="delivery-2/part.csv")
    write_landing_file("inventory", 1, f"S1,A,70,0,{BASE_DATE}")
    load_and_restate()

    for name, rebuilt_df in Models(spark, warehouse_dir).named(*restated.facts).items():
        assert collect_sorted_rows(
            restated.facts[name].read(), *rebuilt_df.columns
        ) == collect_sorted_rows(rebuilt_df)
    assert collect_sorted_rows(
        restated.changes.read(), "model", "change_type", "old_units", "new_units"
    ) == [
        ("fct_inventory", "update", 6, 8),
        ("fct_inventory", "update", 7, 9),
        ("fct_sales", "delete", 3, None),
        ("fct_sales", "insert", None, 5),
        ("fct_sales", "update", 1, 9),
        ("fct_sales", "update", 2, 1),
        ("fct_sales", "update", 4, 4),
    ]
