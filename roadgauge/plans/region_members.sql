-- The distinct pairs of authority and region.
-- needs: authority_dimension
SELECT DISTINCT local_authority_ons_code AS authority, region_ons_code FROM authority_dimension
