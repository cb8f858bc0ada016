-- needs: typed_copies
SELECT * FROM typed_copies
WHERE transaction_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_key
    ORDER BY last_modified_at DESC NULLS LAST, _loaded_at DESC, _source_file DESC) = 1
