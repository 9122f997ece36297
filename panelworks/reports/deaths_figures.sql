SELECT country, year, value FROM ({{yearly_figures}}) WHERE measure = 'deaths'
