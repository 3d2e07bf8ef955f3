-- Feature panel from the four subject tables (views climate_year, health_econ_year, tourism_year and cultural).
SELECT name, year, c.* EXCLUDE (name, country_code, year), h.* EXCLUDE (name, country_code, year),
       t.* EXCLUDE (name, country_code, year), u.* EXCLUDE (name)
FROM climate_year c JOIN health_econ_year h USING (name, year) JOIN tourism_year t USING (name, year) JOIN cultural u USING (name)
