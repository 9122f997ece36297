replace(regexp_replace(lower(name), {{white_space}}), ' ', '_')
