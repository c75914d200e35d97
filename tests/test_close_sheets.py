"""Reforestation sheets, casework logs, soap tabs and client visits on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tablero.plans import casework, oil, reforest, school

D = dt.date
MARCH, APRIL = D(2025, 3, 1), D(2025, 4, 1)


def sheet(spark, entity, cells, *rows):
    """A raw sheet whose rows name only the cells that they fill; the others are null."""
    names = cells.split()
    schema = "row_id long, entity string, row_idx long, " + ", ".join(f"{c} string" for c in names)
    return spark.createDataFrame([(i, r.get("entity", entity), i, *[r.get(c) for c in names]) for i, r in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def close(spark):
    return reforest.conform_close(sheet(
        spark, "ref-1",
        "fecha_corte mes monitoreo_activo ha_monitoreadas_kpi pct_meta_ha plantas_sembradas plantas_vivas pct_sobrevivencia "
        "semaforo_ha semaforo_sobrevivencia logros_del_mes",
        {"fecha_corte": "03/04/2025", "monitoreo_activo": "Sí", "ha_monitoreadas_kpi": "12,5", "pct_meta_ha": "0,8", "pct_sobrevivencia": "92",
         "semaforo_ha": " En Ruta ", "semaforo_sobrevivencia": "cumplida"},
        {"mes": "Abril", "semaforo_ha": "sin clasificar"},
        {"mes": "mayo", "monitoreo_activo": "x", "logros_del_mes": "siembra"},
        {"entity": "ref-2", "mes": "mayo"},
        {"entity": "ref-2", "fecha_corte": "pendiente"},
    ))


def test_close_rows_borrow_the_year_and_read_month_first_dates(close):
    got = {r.row_id: r for r in close.collect()}
    assert [got[i].period for i in sorted(got)] == [MARCH, APRIL, D(2025, 5, 1), D(2026, 5, 1)]  # the last row has no month
    first = got[0]
    assert (first.hectares, first.pct_target_ha, first.pct_survival) == (12.5, 80.0, 92.0)
    assert (first.status_ha, first.status_survival, got[1].status_ha, got[1].status_survival) == ("yellow", "green", "blue", "grey")
    assert [got[i].has_data for i in range(4)] == [True, False, True, False]


def test_active_months_are_never_reset(close):
    got = {(r.entity, r.period.month): r.active_months for r in reforest.active_months(close).collect()}
    assert got == {("ref-1", 3): 1, ("ref-1", 4): 1, ("ref-1", 5): 2, ("ref-2", 5): 0}


def test_reported_kpis(spark, close):
    kpis = reforest.conform_kpis(sheet(
        spark, "ref-1",
        "subindicador_id subindicador mes periodo_clave unidad semaforo nota_tecnica orden_indicador mes_orden activo_mes "
        "valor_mes valor_acumulado meta_anual pct_meta_anual",
        {"subindicador_id": " kpi2.1 ", "periodo_clave": "2025-03", "valor_mes": "5", "valor_acumulado": "10", "meta_anual": "40", "orden_indicador": "2"},
        {"subindicador_id": "KPI1.1", "mes_orden": "4", "activo_mes": "no", "orden_indicador": "1"},
        {"subindicador_id": "KPI2.1", "periodo_clave": "2025-03", "valor_mes": "7", "valor_acumulado": "12", "meta_anual": "48", "orden_indicador": "2"},
        {"subindicador_id": "KPI3.1", "mes": "?"},
    ))
    got = {r.indicator_id: r for r in kpis.collect()}
    assert set(got) == {"KPI1.1", "KPI2.1"}
    again, idle = got["KPI2.1"], got["KPI1.1"]
    assert (again.period, again.value, again.cumulative, again.pct_year) == (MARCH, 7.0, 12.0, 0.25)  # the row entered last counts
    assert (again.met, again.required, again.sort_order) == (True, True, 21)
    assert (idle.period, idle.value, idle.pct_year, idle.met, idle.required, idle.sort_order) == (D(2026, 4, 1), 0.0, None, False, False, 12)
    summary = {r.entity: tuple(r)[1:] for r in reforest.publication_metadata(close, kpis).collect()}
    assert summary == {"ref-1": ("2025-03", "2025-05", 3, 2, True), "ref-2": ("2026-05", "2026-05", 1, 0, False)}


@pytest.fixture(scope="module")
def logs(spark):
    trainings = sheet(
        spark, "mun-1",
        "fecha estado_fila tipo_de_actividad instituciones_participantes observaciones participantes_totales n_tecnicos n_operarios "
        "n_otro_personal mun_san_juan mun_tecpan tema_riego",
        {"fecha": "05/03/2025", "tipo_de_actividad": "Curso SNIP", "participantes_totales": "10", "mun_san_juan": "x", "mun_tecpan": "Sí"},
        {"fecha": "06/03/2025", "tipo_de_actividad": "Taller", "n_tecnicos": "5", "tema_riego": "TRUE"},
        {"fecha": "07/03/2025", "observaciones": "curso snip", "participantes_totales": "4"},
        {"fecha": "08/04/2025", "estado_fila": " incompleta ", "participantes_totales": "9"},
    )
    assistance = sheet(
        spark, "mun-1",
        "fecha estado_fila municipio codigo_corto_del_proyecto nombre_corto_del_proyecto tipo_de_asistencia_actividad linea_enfoque "
        "resultado_o_avance_del_mes observaciones nueva_asistencia_auto cuenta_como_nueva_asistencia sector_agua_potable sector_salud "
        "apoyo_a_codede_consejo",
        {"fecha": "05/03/2025", "municipio": " Tecpan ", "codigo_corto_del_proyecto": "P1", "nueva_asistencia_auto": "1", "sector_agua_potable": "x"},
        {"fecha": "05/03/2025", "codigo_corto_del_proyecto": "P2", "apoyo_a_codede_consejo": "Sí"},
        {"fecha": "06/03/2025", "municipio": "Tecpan", "nombre_corto_del_proyecto": "N", "cuenta_como_nueva_asistencia": "sí", "linea_enfoque": "Manejo de RESIDUOS"},
        {"fecha": "pendiente", "municipio": "Tecpan", "codigo_corto_del_proyecto": "P3", "estado_fila": "INCOMPLETA"},
        {"fecha": "07/03/2025", "municipio": "Tecpan", "tipo_de_asistencia_actividad": "visita", "cuenta_como_nueva_asistencia": "1", "sector_salud": "x"},
    )
    rest = sheet(
        spark, "mun-1",
        "hoja fecha estado_fila municipio tipo_de_estudio estado_del_estudio nuevo_estudio_finalizado_auto se_finalizo_este_mes "
        "sector_comercial sector_mercados estado_del_pirdes pirdes_implementado_auto implementado_este_mes participantes_totales "
        "tipo_de_reunion_espacio tema_principal instituciones_participantes acuerdos_principales mun_tecpan observaciones",
        {"hoja": "estudios", "fecha": "05/03/2025", "municipio": "A", "tipo_de_estudio": "Residuos sólidos", "estado_del_estudio": "Finalizado", "sector_mercados": "x"},
        {"hoja": "estudios", "fecha": "05/03/2025", "municipio": "A", "tipo_de_estudio": "Agua", "se_finalizo_este_mes": "x", "sector_comercial": "x"},
        {"hoja": "estudios", "fecha": "05/03/2025", "municipio": "A", "tipo_de_estudio": "residuos", "estado_del_estudio": "En curso", "sector_mercados": "x"},
        {"hoja": "pirdes", "fecha": "05/03/2025", "municipio": "A", "estado_del_pirdes": "Ya implementado"},
        {"hoja": "pirdes", "fecha": "05/03/2025", "municipio": "B", "participantes_totales": "3"},
        {"hoja": "pirdes", "fecha": "05/03/2025", "municipio": "C", "pirdes_implementado_auto": "1"},
        {"hoja": "reuniones", "fecha": "05/03/2025", "tipo_de_reunion_espacio": " Mesa   técnica ", "mun_tecpan": "x"},
        {"hoja": "reuniones", "fecha": "06/03/2025", "tema_principal": "agua"},
        {"hoja": "reuniones", "fecha": "07/03/2025", "municipio": "A"},
    )
    return casework.CaseworkDetails(casework.trainings_detail(trainings), casework.assistance_detail(assistance), casework.studies_detail(rest),
                                    casework.waste_plans_detail(rest), casework.meetings_detail(rest))


def _by_row(df, *cols):
    return {r.row_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_casework_details(logs):
    snip = casework.CORE_THEME_RULES[0][0]
    assert _by_row(logs.trainings, "municipalities", "themes", "core_themes", "valid", "incomplete") == {
        0: (["san juan", "tecpan"], [], [snip], True, False), 1: ([], ["riego"], [], True, False),
        2: ([], [], [snip], True, False), 3: ([], [], [], False, True)}
    assert _by_row(logs.assistance, "project_key", "valid", "is_new", "prioritised", "incomplete") == {
        0: ("P1|Tecpan", True, True, True, False), 1: ("P2|", False, False, True, False), 2: ("|Tecpan", True, True, True, False),
        3: ("P3|Tecpan", False, False, False, True), 4: ("|Tecpan", True, True, False, False)}
    assert _by_row(logs.studies, "valid", "finished", "counts") == {0: (True, True, True), 1: (True, True, False), 2: (True, False, False)}
    assert _by_row(logs.pirdes, "plan_key", "valid", "implemented") == {3: ("A", True, True), 4: ("B", True, False), 5: ("C", False, True)}
    assert _by_row(logs.meetings, "meeting_type", "municipalities", "valid") == {
        6: ("Mesa técnica", ["tecpan"], True), 7: (casework.NO_MEETING_TYPE, [], True), 8: (casework.NO_MEETING_TYPE, [], False)}


def test_casework_months(logs):
    spine = casework.month_spine(logs)
    totals = {r.period: tuple(r)[2:] for r in casework.monthly_totals(logs, spine).collect()}
    assert totals == {MARCH: (14.0, 1, 3, 3, 2, 1, 2), APRIL: (0.0, 0, 0, 0, 0, 0, 0)}
    quality = {(r.log, r.period.month): tuple(r)[3:] for r in casework.quality_matrix(logs, spine).collect()}
    assert quality == {("trainings", 3): (3, 3, 0, 1), ("trainings", 4): (1, 0, 1, 0), ("assistance", 3): (4, 3, 0, 0), ("assistance", 4): (0, 0, 0, 0),
                       ("studies", 3): (3, 3, 0, 0), ("studies", 4): (0, 0, 0, 0), ("pirdes", 3): (3, 2, 0, 0), ("pirdes", 4): (0, 0, 0, 0),
                       ("meetings", 3): (3, 2, 0, 0), ("meetings", 4): (0, 0, 0, 0)}


def test_casework_breakdowns(logs):
    labels = {(r.dimension, r.label): (r.rows, r.participants) for r in casework.breakdown_by_label(logs).collect()}
    assert labels == {("municipio", "san juan"): (1, 10.0), ("municipio", "tecpan"): (1, 10.0), ("tema", casework.CORE_THEME_RULES[0][0]): (2, 14.0),
                      ("sector", "agua potable"): (1, 0.0), ("sector", "salud"): (1, 0.0), ("sector", casework.NO_SECTOR): (1, 0.0)}
    assert {r.meeting_type: r.meetings for r in casework.meetings_by_type(logs.meetings).collect()} == {"Mesa técnica": 1, casework.NO_MEETING_TYPE: 1}
    assert {r.sector: tuple(r)[3:] for r in casework.studies_by_sector(logs.studies).collect()} == {"mercados": (2, 1, 1), "comercial": (1, 1, 0)}


def test_soap_tabs_and_clients_meet_in_one_month(spark):
    soap = oil.monthly_soap(sheet(
        spark, "oil-1",
        "hoja fecha jabones_de_hotel_producidos jabones_de_tocador_producidos total_producido jabones_de_hotel_vendidos "
        "jabones_de_tocador_vendidos total_venta_q cantidad_de_publicaciones cantidad_de_pruebas",
        {"hoja": "produccion", "fecha": "05/03/2025", "jabones_de_hotel_producidos": "3", "jabones_de_tocador_producidos": "4"},
        {"hoja": " Produccion", "fecha": "06/03/2025", "jabones_de_hotel_producidos": "1", "total_producido": "10"},
        {"hoja": "ventas", "fecha": "06/03/2025", "jabones_de_hotel_vendidos": "2", "jabones_de_tocador_vendidos": "1", "total_venta_q": "30,5"},
        {"hoja": "ventas", "fecha": "31/02/2025", "total_venta_q": "99"},
        {"hoja": "publicaciones", "fecha": "07/03/2025", "cantidad_de_publicaciones": "5", "cantidad_de_pruebas": "8"},
        {"hoja": "pruebas", "fecha": "07/04/2025", "cantidad_de_pruebas": "0"},
    ))
    assert [r.asDict() for r in soap.collect()] == [{
        "entity": "oil-1", "period": MARCH, "produced_hotel": 4.0, "produced_toilet": 4.0, "produced": 17.0, "sold_hotel": 2.0,
        "sold_toilet": 1.0, "sold": 3.0, "revenue": 30.5, "posts": 5.0, "trials": 0.0}]
    clients = oil.monthly_clients(sheet(
        spark, "oil-1", "fecha codigo_jornada cliente_recurrente_catalogo cliente_nuevo_no_listado",
        {"fecha": "05/04/2025", "codigo_jornada": "J1", "cliente_recurrente_catalogo": "Hotel A", "cliente_nuevo_no_listado": "otro"},
        {"fecha": "05/04/2025", "codigo_jornada": "J1", "cliente_recurrente_catalogo": "NO", "cliente_nuevo_no_listado": "Hotel B"},
        {"fecha": "06/04/2025", "codigo_jornada": "J2", "cliente_recurrente_catalogo": " Hotel A "},
        {"fecha": "06/04/2025", "cliente_recurrente_catalogo": "Hotel C"},
        {"fecha": "06/04/2025", "codigo_jornada": "J2", "cliente_recurrente_catalogo": "No"},
    ))
    assert [tuple(r) for r in clients.collect()] == [("oil-1", APRIL, 2, 3)]
    trips = spark.createDataFrame([("oil-1", MARCH, 2, 2, 1, 3.0, 12.5, 12500.0, 1)],
                                  "entity string, period date, valid_rows long, trip_codes long, municipalities long, properties double, "
                                  "oil_liters double, water_liters double, any_trip int")
    wide = {r.period: r for r in oil.align_monthly(trips, clients, soap).collect()}
    assert set(wide) == {MARCH, APRIL}
    assert (wide[MARCH].oil_liters, wide[MARCH].produced, wide[MARCH].clients, wide[MARCH].any_trip) == (12.5, 17.0, 0, 1)
    assert (wide[APRIL].oil_liters, wide[APRIL].produced, wide[APRIL].clients, wide[APRIL].any_trip) == (0.0, 0.0, 2, 0)


def test_school_months_match_a_plain_loop(spark, odd):
    months = {}
    for r in school.typed_close(spark, odd).where("period is not null").select("entity", "period").collect():
        months.setdefault(r.entity, set()).add(r.period)
    flagged = school.school_latest_month(spark, odd).collect()
    assert flagged and all(r.is_latest == (r.period == max(months[r.entity])) for r in flagged)
    summary = {r.entity: r for r in school.school_publication_metadata(spark, odd).collect()}
    assert set(summary) == set(months)
    for entity, own in months.items():
        keys = sorted(f"{p:%Y-%m}" for p in own)
        got = summary[entity]
        assert (got.first_period, got.latest_period, got.periods, got.period_list) == (keys[0], keys[-1], len(keys), ", ".join(keys))
