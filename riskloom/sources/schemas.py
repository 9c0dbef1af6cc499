"""Column names and declared schemas of the lending tables."""

from __future__ import annotations

APPLICANT_ID_COL = "sk_id_curr"
BUREAU_LOAN_ID_COL = "sk_id_bureau"
PREVIOUS_LOAN_ID_COL = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID_COL, BUREAU_LOAN_ID_COL, PREVIOUS_LOAN_ID_COL)

LABEL_COL = "target"
IS_TRAIN_COL = "is_train"
APPLICATION_KEY = (IS_TRAIN_COL, APPLICANT_ID_COL)
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

# The day offset that source systems write for a missing date.
MISSING_DATE_SENTINEL = 365243


def _parse_ddl(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


_APPLICATION_COLUMNS_DDL = """
    contract_kind string, flag_has_car string, flag_has_dwelling string, flag_paperless string,
    income_kind string, schooling string, household_kind string, occupation string,
    employer_sector string, case_note string, cnt_children int, cnt_fam_members double,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    days_birth int, days_employed int, days_at_address double, days_last_phone_change double,
    own_car_age double, ext_source_1 double, ext_source_2 double, ext_source_3 double,
    district_density double, district_grade int, hour_appr_process_start int, flag_gave_phone int,
    flag_gave_email int, dwelling_area_norm double, dwelling_age_norm double,
    cnt_enquiries_year double, device_score double
"""

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "application_train": _parse_ddl(
        f"sk_id_curr bigint, target int, {_APPLICATION_COLUMNS_DDL}"
    ),
    "application_test": _parse_ddl(f"sk_id_curr bigint, {_APPLICATION_COLUMNS_DDL}"),
    "bureau": _parse_ddl("""
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_kind string,
        currency_kind string, days_opened int, days_planned_end double, days_last_report int,
        overdue_day_count int, cnt_credit_prolong int, amt_credit_max_overdue double,
        amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_limit double,
        amt_credit_sum_overdue double, amt_annuity double
    """),
    "bureau_balance": _parse_ddl(
        "sk_id_bureau bigint, months_balance int, status string"
    ),
    "previous_application": _parse_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, name_contract_status string, product_kind string,
        sales_channel string, goods_group string, refusal_code string, flag_insured string,
        case_note string, amt_annuity double, amt_application double, amt_credit double,
        amt_down_payment double, amt_goods_price double, rate_down_payment double,
        hour_appr_process_start int, cnt_payment double, days_decision int,
        days_first_drawing double, days_first_due double, settled_days double
    """),
    "pos_cash_balance": _parse_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_term double,
        cnt_term_left double, overdue_day_count int, amt_late_fee double, loan_state string,
        flag_autopay string, flag_statement_sent string
    """),
    "installments_payments": _parse_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, schedule_version int, instalment_no int,
        days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double
    """),
    "credit_card_balance": _parse_ddl("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double, amt_limit int,
        amt_drawn double, amt_min_due double, amt_repaid double, amt_fee_waived double,
        cnt_drawings int, overdue_day_count int, card_state string
    """),
    "bureau_csv_lines": _parse_ddl(
        "file_name string, line_no bigint, line_text string"
    ),
}

# The eight tables that features are built from; `bureau_csv_lines` holds raw lines awaiting ingestion.
LENDING_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "bureau_csv_lines")
