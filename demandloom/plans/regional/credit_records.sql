-- uses: readable_pages
-- Numbers are cast from their JSON text, in which a quoted number keeps its quotes and fails.
SELECT response_id, record_no::INT AS record_no,
       r ->> 'Municipio' AS municipio, r ->> 'nomeProduto' AS nome_produto,
       try_cast(regexp_extract((r -> 'MesEmissao')::VARCHAR, '^-?\d+$') AS INT) AS mes_emissao,
       try_cast(regexp_extract((r -> 'AnoEmissao')::VARCHAR, '^-?\d+$') AS INT) AS ano_emissao,
       r ->> 'cdPrograma' AS cd_programa, r ->> 'cdSubPrograma' AS cd_sub_programa,
       r ->> 'cdFonteRecurso' AS cd_fonte_recurso, r ->> 'cdTipoSeguro' AS cd_tipo_seguro,
       r ->> 'cdEstado' AS cd_estado, try_cast(concat(r -> 'VlCusteio') AS DOUBLE) AS vl_custeio,
       r ->> 'cdProduto' AS cd_produto, r ->> 'codCadMu' AS cod_cad_mu,
       r ->> 'Atividade' AS atividade, r ->> 'cdModalidade' AS cd_modalidade,
       r ->> 'codIbge' AS cod_ibge, try_cast(concat(r -> 'AreaCusteio') AS DOUBLE) AS area_custeio
FROM (
    SELECT response_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS r
    FROM readable_pages
)
