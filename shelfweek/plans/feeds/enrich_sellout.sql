-- uses: paired_sellout
SELECT * FROM paired_sellout WHERE barcode IS DISTINCT FROM 'No Definido'
