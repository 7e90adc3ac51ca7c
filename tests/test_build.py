"""Test building the lead and contract fact tables. Phone numbers and emails are synthetic."""

from adledger.operators.persons import IDENTITY_COLUMNS, assign_persons
from adledger.plans import build
from tests.support import at, write_input_file, collect_sorted

AS_OF = at("2026-03-12 03:00")


def make_export(export_id, lead_id, **fields):
    timestamps = {"exported_at": at("2026-03-02"), "created_at": at("2026-03-01")}
    return {"export_id": export_id, "lead_id": lead_id} | timestamps | fields


def build_from_tables(data_dir, warehouse, **tables):
    for source in build.SOURCES:
        write_input_file(data_dir, source, tables.get(source, []))
    build.build_models(str(data_dir), warehouse, AS_OF)


def test_identity_resolution_runs_once_on_staged_contacts(
    tmp_path, warehouse, monkeypatch, capsys
):
    def spy_assign_persons(leads):
        captured_inputs.append(leads)
        return assign_persons(leads)

    captured_inputs = []
    monkeypatch.setattr(build, "assign_persons", spy_assign_persons)
    build_from_tables(
        tmp_path, warehouse, crm_leads=[make_export(1, 1, landing_url="/apply")]
    )
    [leads_df] = captured_inputs
    leads_df.explain()
    assert tuple(leads_df.columns) == IDENTITY_COLUMNS
    assert "Exchange" not in capsys.readouterr().out


def test_deduplicated_leads_use_latest_export_with_edge_case_rows(tmp_path, warehouse):
    exports = [
        make_export(1, 1, phone="1", counselor_id=7),
        make_export(2, 1, phone="1", counselor_id=8, fb_lead_id="form"),
        make_export(3, 2, phone="1", email="a", counselor_id=9),
        make_export(4, 3, email="A"),
        *[make_export(5, 4, landing_url="/?utm_campaign=spring")] * 2,
        make_export(6, 5, phone="", email=" "),
        make_export(7, None),
    ]
    campaign = {"platform": "zalo", "campaign_id": "7"}
    build_from_tables(
        tmp_path,
        warehouse,
        crm_leads=exports,
        platform_leads=[campaign | {"fb_lead_id": "form"}] * 2,
        raw_ads=[campaign | {"campaign_name": "spring"}],
        crm_contracts=[(1, 3, None, AS_OF), (2, None, None, AS_OF)],
    )
    leads_df, contracts_df = (
        warehouse.table(name).read() for name in ("fct_leads", "fct_contracts")
    )
    assert collect_sorted(
        leads_df, "lead_id", "lead_count", "source_type", "counselor_id"
    ) == [
        (1, 3, "form", 8),
        (4, 1, "website", None),
        (5, 1, "organic", None),
    ]
    attributions = collect_sorted(
        contracts_df, "contract_id", "person_id", "campaign_id"
    )
    assert attributions == [(1, 1, "7"), (2, None, None)]
