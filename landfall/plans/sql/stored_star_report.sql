-- uses: state_arrivals_by_month
SELECT * FROM state_arrivals_by_month
