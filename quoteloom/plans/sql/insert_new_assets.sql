-- uses: first_sightings
SELECT * FROM stored_assets
UNION ALL BY NAME
SELECT * FROM first_sightings ANTI JOIN stored_assets USING (id)
