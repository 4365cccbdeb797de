-- The keywords of each problem category, in order of precedence.
SELECT * FROM (VALUES
    (1, 'SOCIAL', 'social|comunidad|poblacion|huelga|protesta'),
    (2, 'PRESUPUESTO', 'presupuesto|financiero|recursos|transferencia|dinero|pago|pension'),
    (3, 'TECNICO', 'tecnico|expediente|terreno|diseño|suelo|clima|lluvia'),
    (4, 'CONTRATACION', 'licitacion|contrato|arbitraje|proceso|legal|norma|adenda'),
    (5, 'EMERGENCIA', 'covid|pandemia|emergencia|sanitaria')
) AS rules (rule_no, category, keywords)
