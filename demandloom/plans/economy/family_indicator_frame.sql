-- uses: family_indicator_pairs
PIVOT family_indicator_pairs
ON indicator IN (
    'aquisicao_imob', 'contrucao_imobiliaria', 'ibc_atividade_economica', 'ind_custo_credito',
    'geral_ipca', 'ipca_artigos_residencia', 'reforma_ou_ampliacao', 'tax_desocupacao',
    'inadimplencia', 'fabri_eletrodomesticos', 'fabricacao_fogoes_refrig_maq_lavar_seca',
    'fabri_outros_eletrodomesticos', 'concessoes_credito_milhoes',
    'taxa_media_mensal_operacoes_credito', 'consumo_eletrico_quantgwh', 'intencao_consumo_familia',
    'rendimento_real_medio', 'renda_nacional_disponivel_mi', 'paridade_compra_salario',
    'endividamento_familias'
)
USING max(indicator_value)
GROUP BY familia, periodo, qty
