SELECT * FROM unit_findings
