-- Folding: accents removed, Ñ as N, lower case, only a-z and 0-9.
WITH c AS ({_canton_attributes})
SELECT canton_codigo, canton_nombre, canton_nombre_inec,
       coalesce(len(list_filter(string_split_regex(canton_nombre, '[ _]+'),
           lambda w: length(regexp_replace(lower(strip_accents(w)), '[^a-z0-9]', '', 'g')) >= 3
                AND contains(regexp_replace(lower(strip_accents(canton_nombre_inec)), '[^a-z0-9]', '', 'g'),
                             regexp_replace(lower(strip_accents(w)), '[^a-z0-9]', '', 'g')))) > 0, false) AS matches
FROM c WHERE tiene_emergencias AND canton_codigo IN (SELECT canton_codigo FROM canton_population)
