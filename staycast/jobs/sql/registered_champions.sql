SELECT * FROM model_versions
WHERE version_alias = 'champion'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC, version_id DESC) = 1
