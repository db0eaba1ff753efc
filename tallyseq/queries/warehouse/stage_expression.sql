-- uses: staged_rows(loads = expression_loads) as staged
SELECT * FROM staged
