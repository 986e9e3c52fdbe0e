-- Rows of the 27 report sheets, names compared after trimming.
SELECT source_path, sheet_index, sheet_name, row_num, cells FROM sheet_rows
WHERE trim(sheet_name, E' \t\r\n') IN (
    'ESG Active-Classical GICS', 'ESG Active-Total Exposure', 'ESG Active-ESG Risk Score', 'ESG Active-Controversy Sco',
    'ESG Active-CO2 Emissions', 'ESG Active-Waste Intensity', 'ESG Active-ESG Risk Moment', 'ESG Active-NNIP Risk Indic',
    'ESG Active-Water Intensity',
    'ESG Active-Classical GICS (1)', 'ESG Active-Total Exposure (1)', 'ESG Active-ESG Risk Score(1)', 'ESG Active-Controversy Sco(1)',
    'ESG Active-CO2 Emissions(1)', 'ESG Active-Waste Intensity(1)', 'ESG Active-ESG Risk Moment(1)', 'ESG Active-NNIP Risk Indic(1)',
    'ESG Active-Water Intensity(1)',
    'ESG Active-Classical GICS (2)', 'ESG Active-Total Exposure (2)', 'ESG Active-ESG Risk Score(2)', 'ESG Active-Controversy Sco(2)',
    'ESG Active-CO2 Emissions(2)', 'ESG Active-Waste Intensity(2)', 'ESG Active-ESG Risk Moment(2)', 'ESG Active-NNIP Risk Indic(2)',
    'ESG Active-Water Intensity(2)')
