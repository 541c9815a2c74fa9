-- uses: file_operations_scoped
SELECT * FROM file_operations_scoped WHERE operation != ''
