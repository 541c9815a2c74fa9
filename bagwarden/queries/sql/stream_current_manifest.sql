-- uses: current_manifest_scoped
SELECT * FROM current_manifest_scoped
