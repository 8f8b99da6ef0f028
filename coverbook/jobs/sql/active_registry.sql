SELECT reg_ans, nome_fantasia, modalidade
FROM registry WHERE modalidade <> 'Administradora de Benefícios'
