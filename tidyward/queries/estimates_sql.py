"""DuckDB SQL equivalent of the only ``estimates`` query with an exact result."""

from tidyward.queries.sql_parts import key, union

APPROX_ORPHAN_SCREEN = union(f"""
    SELECT '{table}' AS table_name, id AS id_consulta, count(*) AS n_rows
    FROM (SELECT {key("id_consulta")} AS id FROM {table})
    ANTI JOIN (SELECT {key("id_consulta")} AS id FROM consultas) USING (id)
    WHERE id IS NOT NULL GROUP BY ALL
    """ for table in ("examenes", "medicamentos"))
