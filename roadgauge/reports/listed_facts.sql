-- Each fact once per row of the authority dimension with its code.
-- needs: facts, authority_dimension
SELECT facts.*, region_name
FROM facts JOIN authority_dimension ON local_authority_ons_code = authority
