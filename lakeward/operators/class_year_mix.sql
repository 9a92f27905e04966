-- Students per class year, term and campus.
WITH deliveries AS (
  SELECT delivery_id, max(file_name) AS file_name, max(landed_at) AS landed_at
  FROM landed_lines GROUP BY delivery_id
), named AS (
  SELECT *,
    regexp_matches(file_name, '^(3wk_[0-9]{4}_[1-4]_3_[0-9]{2}|eot_[0-9]{4}_[1-4]_E_[0-9]{2})_[0-9]+[.]txt$') AS ok,
    regexp_extract(file_name, '^([a-z0-9]+)_', 1) AS layout,
    regexp_extract(file_name, '^[a-z0-9]+_([0-9]{4})_', 1) AS year_registered,
    regexp_extract(file_name, '^[a-z0-9]+_[0-9]{4}_([1-4])_', 1) AS term_registered_code,
    regexp_extract(file_name, '^[a-z0-9]+_[0-9]{4}_[1-4]_([3E])_', 1) AS record_type,
    regexp_extract(file_name, '^[a-z0-9]+_[0-9]{4}_[1-4]_[3E]_([0-9]{2})_', 1) AS campus_registered_code
  FROM deliveries
), current_deliveries AS (
  SELECT * FROM named WHERE ok
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1
), routed AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line, c.layout, c.year_registered, c.term_registered_code,
         c.record_type, c.campus_registered_code
  FROM landed_lines l JOIN current_deliveries c ON l.delivery_id = c.delivery_id
), typed_3wk AS (
  SELECT
    CASE WHEN length((CASE WHEN p[2] = '\N' THEN NULL ELSE p[2] END)) <= 2 THEN (CASE WHEN p[2] = '\N' THEN NULL ELSE p[2] END) END AS file_campus_registered_code,
    CASE WHEN length((CASE WHEN p[3] = '\N' THEN NULL ELSE p[3] END)) <= 10 THEN (CASE WHEN p[3] = '\N' THEN NULL ELSE p[3] END) END AS identification_number,
    CASE WHEN regexp_matches((CASE WHEN p[4] = '\N' THEN NULL ELSE p[4] END), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim((CASE WHEN p[4] = '\N' THEN NULL ELSE p[4] END)) AS TINYINT) END AS file_year_registered,
    CASE WHEN length((CASE WHEN p[5] = '\N' THEN NULL ELSE p[5] END)) <= 1 THEN (CASE WHEN p[5] = '\N' THEN NULL ELSE p[5] END) END AS file_term_registered_code,
    CASE WHEN length((CASE WHEN p[6] = '\N' THEN NULL ELSE p[6] END)) <= 35 THEN (CASE WHEN p[6] = '\N' THEN NULL ELSE p[6] END) END AS name,
    CASE WHEN length((CASE WHEN p[7] = '\N' THEN NULL ELSE p[7] END)) <= 9 THEN (CASE WHEN p[7] = '\N' THEN NULL ELSE p[7] END) END AS social_security_number,
    CASE WHEN length((CASE WHEN p[8] = '\N' THEN NULL ELSE p[8] END)) <= 6 THEN (CASE WHEN p[8] = '\N' THEN NULL ELSE p[8] END) END AS date_of_birth,
    CASE WHEN length((CASE WHEN p[9] = '\N' THEN NULL ELSE p[9] END)) <= 1 THEN (CASE WHEN p[9] = '\N' THEN NULL ELSE p[9] END) END AS sex_code,
    CASE WHEN length((CASE WHEN p[10] = '\N' THEN NULL ELSE p[10] END)) <= 1 THEN (CASE WHEN p[10] = '\N' THEN NULL ELSE p[10] END) END AS ethnic_origin_code,
    CASE WHEN length((CASE WHEN p[11] = '\N' THEN NULL ELSE p[11] END)) <= 3 THEN (CASE WHEN p[11] = '\N' THEN NULL ELSE p[11] END) END AS home_location_code,
    CASE WHEN length((CASE WHEN p[12] = '\N' THEN NULL ELSE p[12] END)) <= 3 THEN (CASE WHEN p[12] = '\N' THEN NULL ELSE p[12] END) END AS citizenship_country_code,
    CASE WHEN length((CASE WHEN p[13] = '\N' THEN NULL ELSE p[13] END)) <= 2 THEN (CASE WHEN p[13] = '\N' THEN NULL ELSE p[13] END) END AS citizenship_status_code,
    CASE WHEN length((CASE WHEN p[14] = '\N' THEN NULL ELSE p[14] END)) <= 1 THEN (CASE WHEN p[14] = '\N' THEN NULL ELSE p[14] END) END AS registration_status_fees_code,
    CASE WHEN length((CASE WHEN p[15] = '\N' THEN NULL ELSE p[15] END)) <= 1 THEN (CASE WHEN p[15] = '\N' THEN NULL ELSE p[15] END) END AS registration_status_code,
    CASE WHEN length((CASE WHEN p[16] = '\N' THEN NULL ELSE p[16] END)) <= 2 THEN (CASE WHEN p[16] = '\N' THEN NULL ELSE p[16] END) END AS college_code,
    CASE WHEN length((CASE WHEN p[17] = '\N' THEN NULL ELSE p[17] END)) <= 2 THEN (CASE WHEN p[17] = '\N' THEN NULL ELSE p[17] END) END AS college_code_1,
    CASE WHEN length((CASE WHEN p[18] = '\N' THEN NULL ELSE p[18] END)) <= 2 THEN (CASE WHEN p[18] = '\N' THEN NULL ELSE p[18] END) END AS college_code_2,
    CASE WHEN length((CASE WHEN p[19] = '\N' THEN NULL ELSE p[19] END)) <= 2 THEN (CASE WHEN p[19] = '\N' THEN NULL ELSE p[19] END) END AS college_code_3,
    CASE WHEN length((CASE WHEN p[20] = '\N' THEN NULL ELSE p[20] END)) <= 3 THEN (CASE WHEN p[20] = '\N' THEN NULL ELSE p[20] END) END AS major_code,
    CASE WHEN length((CASE WHEN p[21] = '\N' THEN NULL ELSE p[21] END)) <= 3 THEN (CASE WHEN p[21] = '\N' THEN NULL ELSE p[21] END) END AS major_code_1,
    CASE WHEN length((CASE WHEN p[22] = '\N' THEN NULL ELSE p[22] END)) <= 3 THEN (CASE WHEN p[22] = '\N' THEN NULL ELSE p[22] END) END AS major_code_2,
    CASE WHEN length((CASE WHEN p[23] = '\N' THEN NULL ELSE p[23] END)) <= 3 THEN (CASE WHEN p[23] = '\N' THEN NULL ELSE p[23] END) END AS major_code_3,
    CASE WHEN length((CASE WHEN p[24] = '\N' THEN NULL ELSE p[24] END)) <= 6 THEN (CASE WHEN p[24] = '\N' THEN NULL ELSE p[24] END) END AS special_program_code,
    CASE WHEN length((CASE WHEN p[25] = '\N' THEN NULL ELSE p[25] END)) <= 1 THEN (CASE WHEN p[25] = '\N' THEN NULL ELSE p[25] END) END AS class_year_code,
    CASE WHEN trim((CASE WHEN p[26] = '\N' THEN NULL ELSE p[26] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[26] = '\N' THEN NULL ELSE p[26] END) AS DECIMAL(4,1)) END AS units_completed_ttd,
    CASE WHEN trim((CASE WHEN p[27] = '\N' THEN NULL ELSE p[27] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[27] = '\N' THEN NULL ELSE p[27] END) AS DECIMAL(3,1)) END AS units_attempted_graded_pnp_current_term,
    CASE WHEN trim((CASE WHEN p[28] = '\N' THEN NULL ELSE p[28] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[28] = '\N' THEN NULL ELSE p[28] END) AS DECIMAL(4,1)) END AS units_attempted_ttd_graded_uc,
    CASE WHEN trim((CASE WHEN p[29] = '\N' THEN NULL ELSE p[29] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[29] = '\N' THEN NULL ELSE p[29] END) AS DECIMAL(4,1)) END AS grade_points_ttd_uc,
    CASE WHEN trim((CASE WHEN p[30] = '\N' THEN NULL ELSE p[30] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[30] = '\N' THEN NULL ELSE p[30] END) AS DECIMAL(4,1)) END AS units_passed_ttd_graded_uc,
    CASE WHEN trim((CASE WHEN p[31] = '\N' THEN NULL ELSE p[31] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[31] = '\N' THEN NULL ELSE p[31] END) AS DECIMAL(3,1)) END AS units_incomplete_ttd_uc,
    CASE WHEN trim((CASE WHEN p[32] = '\N' THEN NULL ELSE p[32] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[32] = '\N' THEN NULL ELSE p[32] END) AS DECIMAL(3,1)) END AS units_attempted_lower_division,
    CASE WHEN trim((CASE WHEN p[33] = '\N' THEN NULL ELSE p[33] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[33] = '\N' THEN NULL ELSE p[33] END) AS DECIMAL(3,1)) END AS units_attempted_upper_division,
    CASE WHEN trim((CASE WHEN p[34] = '\N' THEN NULL ELSE p[34] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[34] = '\N' THEN NULL ELSE p[34] END) AS DECIMAL(3,1)) END AS units_attempted_graduate,
    CASE WHEN length((CASE WHEN p[35] = '\N' THEN NULL ELSE p[35] END)) <= 1 THEN (CASE WHEN p[35] = '\N' THEN NULL ELSE p[35] END) END AS part_time_code,
    CASE WHEN regexp_matches((CASE WHEN p[36] = '\N' THEN NULL ELSE p[36] END), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim((CASE WHEN p[36] = '\N' THEN NULL ELSE p[36] END)) AS TINYINT) END AS qtrs_reg_since_adv_to_candidacy,
    CASE WHEN length((CASE WHEN p[37] = '\N' THEN NULL ELSE p[37] END)) <= 2 THEN (CASE WHEN p[37] = '\N' THEN NULL ELSE p[37] END) END AS degree_program_code_1,
    CASE WHEN length((CASE WHEN p[38] = '\N' THEN NULL ELSE p[38] END)) <= 2 THEN (CASE WHEN p[38] = '\N' THEN NULL ELSE p[38] END) END AS degree_program_code_2,
    CASE WHEN length((CASE WHEN p[39] = '\N' THEN NULL ELSE p[39] END)) <= 2 THEN (CASE WHEN p[39] = '\N' THEN NULL ELSE p[39] END) END AS degree_program_code_3,
    CASE WHEN length((CASE WHEN p[40] = '\N' THEN NULL ELSE p[40] END)) <= 1 THEN (CASE WHEN p[40] = '\N' THEN NULL ELSE p[40] END) END AS student_level_code,
    CASE WHEN length((CASE WHEN p[41] = '\N' THEN NULL ELSE p[41] END)) <= 1 THEN (CASE WHEN p[41] = '\N' THEN NULL ELSE p[41] END) END AS semester_quarter_code,
    CASE WHEN length((CASE WHEN p[42] = '\N' THEN NULL ELSE p[42] END)) <= 1 THEN (CASE WHEN p[42] = '\N' THEN NULL ELSE p[42] END) END AS disability_code,
    CASE WHEN regexp_matches((CASE WHEN p[43] = '\N' THEN NULL ELSE p[43] END), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim((CASE WHEN p[43] = '\N' THEN NULL ELSE p[43] END)) AS INTEGER) END AS professional_school_fee_amount,
    CASE WHEN trim((CASE WHEN p[44] = '\N' THEN NULL ELSE p[44] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[44] = '\N' THEN NULL ELSE p[44] END) AS DECIMAL(4,1)) END AS units_credited_by_exam_ap,
    CASE WHEN trim((CASE WHEN p[45] = '\N' THEN NULL ELSE p[45] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[45] = '\N' THEN NULL ELSE p[45] END) AS DECIMAL(4,1)) END AS units_credited_by_exam_ib,
    CASE WHEN trim((CASE WHEN p[46] = '\N' THEN NULL ELSE p[46] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[46] = '\N' THEN NULL ELSE p[46] END) AS DECIMAL(4,1)) END AS units_credited_by_exam_uc,
    CASE WHEN trim((CASE WHEN p[47] = '\N' THEN NULL ELSE p[47] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[47] = '\N' THEN NULL ELSE p[47] END) AS DECIMAL(4,1)) END AS units_credited_from_ccc,
    CASE WHEN trim((CASE WHEN p[48] = '\N' THEN NULL ELSE p[48] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[48] = '\N' THEN NULL ELSE p[48] END) AS DECIMAL(4,1)) END AS units_credited_from_other_non_uc,
    CASE WHEN trim((CASE WHEN p[49] = '\N' THEN NULL ELSE p[49] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[49] = '\N' THEN NULL ELSE p[49] END) AS DECIMAL(3,1)) END AS non_degree_units_attempted_curr,
    CASE WHEN trim((CASE WHEN p[50] = '\N' THEN NULL ELSE p[50] END)) = '' THEN NULL ELSE TRY_CAST((CASE WHEN p[50] = '\N' THEN NULL ELSE p[50] END) AS DECIMAL(4,1)) END AS units_passed_ttd_pnp_uc,
    CASE WHEN length((CASE WHEN p[51] = '\N' THEN NULL ELSE p[51] END)) <= 1 THEN (CASE WHEN p[51] = '\N' THEN NULL ELSE p[51] END) END AS in_absentia_status_code,
    CASE WHEN length((CASE WHEN p[52] = '\N' THEN NULL ELSE p[52] END)) <= 1 THEN (CASE WHEN p[52] = '\N' THEN NULL ELSE p[52] END) END AS ethnic_ipeds_new_hispanic_reg,
    CASE WHEN length((CASE WHEN p[53] = '\N' THEN NULL ELSE p[53] END)) <= 1 THEN (CASE WHEN p[53] = '\N' THEN NULL ELSE p[53] END) END AS ethnic_ipeds_new_african_reg,
    CASE WHEN length((CASE WHEN p[54] = '\N' THEN NULL ELSE p[54] END)) <= 1 THEN (CASE WHEN p[54] = '\N' THEN NULL ELSE p[54] END) END AS ethnic_ipeds_new_amind_reg,
    CASE WHEN length((CASE WHEN p[55] = '\N' THEN NULL ELSE p[55] END)) <= 1 THEN (CASE WHEN p[55] = '\N' THEN NULL ELSE p[55] END) END AS ethnic_ipeds_new_asian_reg,
    CASE WHEN length((CASE WHEN p[56] = '\N' THEN NULL ELSE p[56] END)) <= 1 THEN (CASE WHEN p[56] = '\N' THEN NULL ELSE p[56] END) END AS ethnic_ipeds_new_pacific_reg,
    CASE WHEN length((CASE WHEN p[57] = '\N' THEN NULL ELSE p[57] END)) <= 1 THEN (CASE WHEN p[57] = '\N' THEN NULL ELSE p[57] END) END AS ethnic_ipeds_new_white_reg,
    CASE WHEN length((CASE WHEN p[58] = '\N' THEN NULL ELSE p[58] END)) <= 1 THEN (CASE WHEN p[58] = '\N' THEN NULL ELSE p[58] END) END AS ethnic_uc_african_american_reg,
    CASE WHEN length((CASE WHEN p[59] = '\N' THEN NULL ELSE p[59] END)) <= 1 THEN (CASE WHEN p[59] = '\N' THEN NULL ELSE p[59] END) END AS ethnic_uc_african_reg,
    CASE WHEN length((CASE WHEN p[60] = '\N' THEN NULL ELSE p[60] END)) <= 1 THEN (CASE WHEN p[60] = '\N' THEN NULL ELSE p[60] END) END AS ethnic_uc_caribbean_reg,
    CASE WHEN length((CASE WHEN p[61] = '\N' THEN NULL ELSE p[61] END)) <= 1 THEN (CASE WHEN p[61] = '\N' THEN NULL ELSE p[61] END) END AS ethnic_uc_other_bl_reg,
    CASE WHEN length((CASE WHEN p[62] = '\N' THEN NULL ELSE p[62] END)) <= 1 THEN (CASE WHEN p[62] = '\N' THEN NULL ELSE p[62] END) END AS ethnic_uc_am_indian_ak_nat_reg,
    CASE WHEN length((CASE WHEN p[63] = '\N' THEN NULL ELSE p[63] END)) <= 1 THEN (CASE WHEN p[63] = '\N' THEN NULL ELSE p[63] END) END AS ethnic_uc_asian_indian_reg,
    CASE WHEN length((CASE WHEN p[64] = '\N' THEN NULL ELSE p[64] END)) <= 1 THEN (CASE WHEN p[64] = '\N' THEN NULL ELSE p[64] END) END AS ethnic_uc_east_indian_pak_reg,
    CASE WHEN length((CASE WHEN p[65] = '\N' THEN NULL ELSE p[65] END)) <= 1 THEN (CASE WHEN p[65] = '\N' THEN NULL ELSE p[65] END) END AS ethnic_uc_bangladeshi_reg,
    CASE WHEN length((CASE WHEN p[66] = '\N' THEN NULL ELSE p[66] END)) <= 1 THEN (CASE WHEN p[66] = '\N' THEN NULL ELSE p[66] END) END AS ethnic_uc_cambodian_reg,
    CASE WHEN length((CASE WHEN p[67] = '\N' THEN NULL ELSE p[67] END)) <= 1 THEN (CASE WHEN p[67] = '\N' THEN NULL ELSE p[67] END) END AS ethnic_uc_chinese_reg,
    CASE WHEN length((CASE WHEN p[68] = '\N' THEN NULL ELSE p[68] END)) <= 1 THEN (CASE WHEN p[68] = '\N' THEN NULL ELSE p[68] END) END AS ethnic_uc_filipino_reg,
    CASE WHEN length((CASE WHEN p[69] = '\N' THEN NULL ELSE p[69] END)) <= 1 THEN (CASE WHEN p[69] = '\N' THEN NULL ELSE p[69] END) END AS ethnic_uc_hmong_reg,
    CASE WHEN length((CASE WHEN p[70] = '\N' THEN NULL ELSE p[70] END)) <= 1 THEN (CASE WHEN p[70] = '\N' THEN NULL ELSE p[70] END) END AS ethnic_uc_indonesian_reg,
    CASE WHEN length((CASE WHEN p[71] = '\N' THEN NULL ELSE p[71] END)) <= 1 THEN (CASE WHEN p[71] = '\N' THEN NULL ELSE p[71] END) END AS ethnic_uc_japanese_reg,
    CASE WHEN length((CASE WHEN p[72] = '\N' THEN NULL ELSE p[72] END)) <= 1 THEN (CASE WHEN p[72] = '\N' THEN NULL ELSE p[72] END) END AS ethnic_uc_korean_reg,
    CASE WHEN length((CASE WHEN p[73] = '\N' THEN NULL ELSE p[73] END)) <= 1 THEN (CASE WHEN p[73] = '\N' THEN NULL ELSE p[73] END) END AS ethnic_uc_laotian_reg,
    CASE WHEN length((CASE WHEN p[74] = '\N' THEN NULL ELSE p[74] END)) <= 1 THEN (CASE WHEN p[74] = '\N' THEN NULL ELSE p[74] END) END AS ethnic_uc_malaysian_reg,
    CASE WHEN length((CASE WHEN p[75] = '\N' THEN NULL ELSE p[75] END)) <= 1 THEN (CASE WHEN p[75] = '\N' THEN NULL ELSE p[75] END) END AS ethnic_uc_pakistani_reg,
    CASE WHEN length((CASE WHEN p[76] = '\N' THEN NULL ELSE p[76] END)) <= 1 THEN (CASE WHEN p[76] = '\N' THEN NULL ELSE p[76] END) END AS ethnic_uc_sri_lankan_reg,
    CASE WHEN length((CASE WHEN p[77] = '\N' THEN NULL ELSE p[77] END)) <= 1 THEN (CASE WHEN p[77] = '\N' THEN NULL ELSE p[77] END) END AS ethnic_uc_taiwanese_reg,
    CASE WHEN length((CASE WHEN p[78] = '\N' THEN NULL ELSE p[78] END)) <= 1 THEN (CASE WHEN p[78] = '\N' THEN NULL ELSE p[78] END) END AS ethnic_uc_thai_reg,
    CASE WHEN length((CASE WHEN p[79] = '\N' THEN NULL ELSE p[79] END)) <= 1 THEN (CASE WHEN p[79] = '\N' THEN NULL ELSE p[79] END) END AS ethnic_uc_vietnamese_reg,
    CASE WHEN length((CASE WHEN p[80] = '\N' THEN NULL ELSE p[80] END)) <= 1 THEN (CASE WHEN p[80] = '\N' THEN NULL ELSE p[80] END) END AS ethnic_uc_other_asian_reg,
    CASE WHEN length((CASE WHEN p[81] = '\N' THEN NULL ELSE p[81] END)) <= 1 THEN (CASE WHEN p[81] = '\N' THEN NULL ELSE p[81] END) END AS ethnic_uc_cuban_reg,
    CASE WHEN length((CASE WHEN p[82] = '\N' THEN NULL ELSE p[82] END)) <= 1 THEN (CASE WHEN p[82] = '\N' THEN NULL ELSE p[82] END) END AS ethnic_uc_latin_amer_reg,
    CASE WHEN length((CASE WHEN p[83] = '\N' THEN NULL ELSE p[83] END)) <= 1 THEN (CASE WHEN p[83] = '\N' THEN NULL ELSE p[83] END) END AS ethnic_uc_mexican_chicano_reg,
    CASE WHEN length((CASE WHEN p[84] = '\N' THEN NULL ELSE p[84] END)) <= 1 THEN (CASE WHEN p[84] = '\N' THEN NULL ELSE p[84] END) END AS ethnic_uc_puerto_rican_reg,
    CASE WHEN length((CASE WHEN p[85] = '\N' THEN NULL ELSE p[85] END)) <= 1 THEN (CASE WHEN p[85] = '\N' THEN NULL ELSE p[85] END) END AS ethnic_uc_other_hisp_latino_reg,
    CASE WHEN length((CASE WHEN p[86] = '\N' THEN NULL ELSE p[86] END)) <= 1 THEN (CASE WHEN p[86] = '\N' THEN NULL ELSE p[86] END) END AS ethnic_uc_fijian_reg,
    CASE WHEN length((CASE WHEN p[87] = '\N' THEN NULL ELSE p[87] END)) <= 1 THEN (CASE WHEN p[87] = '\N' THEN NULL ELSE p[87] END) END AS ethnic_uc_guamanian_reg,
    CASE WHEN length((CASE WHEN p[88] = '\N' THEN NULL ELSE p[88] END)) <= 1 THEN (CASE WHEN p[88] = '\N' THEN NULL ELSE p[88] END) END AS ethnic_uc_hawaiian_reg,
    CASE WHEN length((CASE WHEN p[89] = '\N' THEN NULL ELSE p[89] END)) <= 1 THEN (CASE WHEN p[89] = '\N' THEN NULL ELSE p[89] END) END AS ethnic_uc_samoan_reg,
    CASE WHEN length((CASE WHEN p[90] = '\N' THEN NULL ELSE p[90] END)) <= 1 THEN (CASE WHEN p[90] = '\N' THEN NULL ELSE p[90] END) END AS ethnic_uc_tongan_reg,
    CASE WHEN length((CASE WHEN p[91] = '\N' THEN NULL ELSE p[91] END)) <= 1 THEN (CASE WHEN p[91] = '\N' THEN NULL ELSE p[91] END) END AS ethnic_uc_other_pac_island_reg,
    CASE WHEN length((CASE WHEN p[92] = '\N' THEN NULL ELSE p[92] END)) <= 1 THEN (CASE WHEN p[92] = '\N' THEN NULL ELSE p[92] END) END AS ethnic_uc_hawaiian_pac_isle_reg,
    CASE WHEN length((CASE WHEN p[93] = '\N' THEN NULL ELSE p[93] END)) <= 1 THEN (CASE WHEN p[93] = '\N' THEN NULL ELSE p[93] END) END AS ethnic_uc_white_european_reg,
    CASE WHEN length((CASE WHEN p[94] = '\N' THEN NULL ELSE p[94] END)) <= 1 THEN (CASE WHEN p[94] = '\N' THEN NULL ELSE p[94] END) END AS ethnic_uc_middleeastern_reg,
    CASE WHEN length((CASE WHEN p[95] = '\N' THEN NULL ELSE p[95] END)) <= 1 THEN (CASE WHEN p[95] = '\N' THEN NULL ELSE p[95] END) END AS ethnic_uc_north_african_reg,
    CASE WHEN length((CASE WHEN p[96] = '\N' THEN NULL ELSE p[96] END)) <= 1 THEN (CASE WHEN p[96] = '\N' THEN NULL ELSE p[96] END) END AS ethnic_uc_other_white_reg,
    CASE WHEN length((CASE WHEN p[97] = '\N' THEN NULL ELSE p[97] END)) <= 1 THEN (CASE WHEN p[97] = '\N' THEN NULL ELSE p[97] END) END AS ethnic_uc_other_reg,
    CASE WHEN length((CASE WHEN p[98] = '\N' THEN NULL ELSE p[98] END)) <= 1 THEN (CASE WHEN p[98] = '\N' THEN NULL ELSE p[98] END) END AS ethnic_uc_afghan_reg,
    CASE WHEN length((CASE WHEN p[99] = '\N' THEN NULL ELSE p[99] END)) <= 1 THEN (CASE WHEN p[99] = '\N' THEN NULL ELSE p[99] END) END AS ethnic_uc_armenian_reg,
    CASE WHEN length((CASE WHEN p[100] = '\N' THEN NULL ELSE p[100] END)) <= 1 THEN (CASE WHEN p[100] = '\N' THEN NULL ELSE p[100] END) END AS ethnic_uc_assyrian_chaldean_reg,
    CASE WHEN length((CASE WHEN p[101] = '\N' THEN NULL ELSE p[101] END)) <= 1 THEN (CASE WHEN p[101] = '\N' THEN NULL ELSE p[101] END) END AS ethnic_uc_azerbaijani_reg,
    CASE WHEN length((CASE WHEN p[102] = '\N' THEN NULL ELSE p[102] END)) <= 1 THEN (CASE WHEN p[102] = '\N' THEN NULL ELSE p[102] END) END AS ethnic_uc_bahraini_reg,
    CASE WHEN length((CASE WHEN p[103] = '\N' THEN NULL ELSE p[103] END)) <= 1 THEN (CASE WHEN p[103] = '\N' THEN NULL ELSE p[103] END) END AS ethnic_uc_circassian_reg,
    CASE WHEN length((CASE WHEN p[104] = '\N' THEN NULL ELSE p[104] END)) <= 1 THEN (CASE WHEN p[104] = '\N' THEN NULL ELSE p[104] END) END AS ethnic_uc_emirati_reg,
    CASE WHEN length((CASE WHEN p[105] = '\N' THEN NULL ELSE p[105] END)) <= 1 THEN (CASE WHEN p[105] = '\N' THEN NULL ELSE p[105] END) END AS ethnic_uc_georgian_reg,
    CASE WHEN length((CASE WHEN p[106] = '\N' THEN NULL ELSE p[106] END)) <= 1 THEN (CASE WHEN p[106] = '\N' THEN NULL ELSE p[106] END) END AS ethnic_uc_iranian_reg,
    CASE WHEN length((CASE WHEN p[107] = '\N' THEN NULL ELSE p[107] END)) <= 1 THEN (CASE WHEN p[107] = '\N' THEN NULL ELSE p[107] END) END AS ethnic_uc_iraqi_reg,
    CASE WHEN length((CASE WHEN p[108] = '\N' THEN NULL ELSE p[108] END)) <= 1 THEN (CASE WHEN p[108] = '\N' THEN NULL ELSE p[108] END) END AS ethnic_uc_israeli_reg,
    CASE WHEN length((CASE WHEN p[109] = '\N' THEN NULL ELSE p[109] END)) <= 1 THEN (CASE WHEN p[109] = '\N' THEN NULL ELSE p[109] END) END AS ethnic_uc_jordanian_reg,
    CASE WHEN length((CASE WHEN p[110] = '\N' THEN NULL ELSE p[110] END)) <= 1 THEN (CASE WHEN p[110] = '\N' THEN NULL ELSE p[110] END) END AS ethnic_uc_kurdish_reg,
    CASE WHEN length((CASE WHEN p[111] = '\N' THEN NULL ELSE p[111] END)) <= 1 THEN (CASE WHEN p[111] = '\N' THEN NULL ELSE p[111] END) END AS ethnic_uc_kuwaiti_reg,
    CASE WHEN length((CASE WHEN p[112] = '\N' THEN NULL ELSE p[112] END)) <= 1 THEN (CASE WHEN p[112] = '\N' THEN NULL ELSE p[112] END) END AS ethnic_uc_lebanese_reg,
    CASE WHEN length((CASE WHEN p[113] = '\N' THEN NULL ELSE p[113] END)) <= 1 THEN (CASE WHEN p[113] = '\N' THEN NULL ELSE p[113] END) END AS ethnic_uc_omani_reg,
    CASE WHEN length((CASE WHEN p[114] = '\N' THEN NULL ELSE p[114] END)) <= 1 THEN (CASE WHEN p[114] = '\N' THEN NULL ELSE p[114] END) END AS ethnic_uc_palestinian_reg,
    CASE WHEN length((CASE WHEN p[115] = '\N' THEN NULL ELSE p[115] END)) <= 1 THEN (CASE WHEN p[115] = '\N' THEN NULL ELSE p[115] END) END AS ethnic_uc_qatari_reg,
    CASE WHEN length((CASE WHEN p[116] = '\N' THEN NULL ELSE p[116] END)) <= 1 THEN (CASE WHEN p[116] = '\N' THEN NULL ELSE p[116] END) END AS ethnic_uc_saudi_arabian_reg,
    CASE WHEN length((CASE WHEN p[117] = '\N' THEN NULL ELSE p[117] END)) <= 1 THEN (CASE WHEN p[117] = '\N' THEN NULL ELSE p[117] END) END AS ethnic_uc_syrian_reg,
    CASE WHEN length((CASE WHEN p[118] = '\N' THEN NULL ELSE p[118] END)) <= 1 THEN (CASE WHEN p[118] = '\N' THEN NULL ELSE p[118] END) END AS ethnic_uc_turkish_reg,
    CASE WHEN length((CASE WHEN p[119] = '\N' THEN NULL ELSE p[119] END)) <= 1 THEN (CASE WHEN p[119] = '\N' THEN NULL ELSE p[119] END) END AS ethnic_uc_yemeni_reg,
    CASE WHEN length((CASE WHEN p[120] = '\N' THEN NULL ELSE p[120] END)) <= 1 THEN (CASE WHEN p[120] = '\N' THEN NULL ELSE p[120] END) END AS ethnic_uc_other_sw_asian_reg,
    CASE WHEN length((CASE WHEN p[121] = '\N' THEN NULL ELSE p[121] END)) <= 1 THEN (CASE WHEN p[121] = '\N' THEN NULL ELSE p[121] END) END AS ethnic_uc_algerian_reg,
    CASE WHEN length((CASE WHEN p[122] = '\N' THEN NULL ELSE p[122] END)) <= 1 THEN (CASE WHEN p[122] = '\N' THEN NULL ELSE p[122] END) END AS ethnic_uc_berber_reg,
    CASE WHEN length((CASE WHEN p[123] = '\N' THEN NULL ELSE p[123] END)) <= 1 THEN (CASE WHEN p[123] = '\N' THEN NULL ELSE p[123] END) END AS ethnic_uc_djiboutian_reg,
    CASE WHEN length((CASE WHEN p[124] = '\N' THEN NULL ELSE p[124] END)) <= 1 THEN (CASE WHEN p[124] = '\N' THEN NULL ELSE p[124] END) END AS ethnic_uc_egyptian_reg,
    CASE WHEN length((CASE WHEN p[125] = '\N' THEN NULL ELSE p[125] END)) <= 1 THEN (CASE WHEN p[125] = '\N' THEN NULL ELSE p[125] END) END AS ethnic_uc_libyan_reg,
    CASE WHEN length((CASE WHEN p[126] = '\N' THEN NULL ELSE p[126] END)) <= 1 THEN (CASE WHEN p[126] = '\N' THEN NULL ELSE p[126] END) END AS ethnic_uc_mauritanian_reg,
    CASE WHEN length((CASE WHEN p[127] = '\N' THEN NULL ELSE p[127] END)) <= 1 THEN (CASE WHEN p[127] = '\N' THEN NULL ELSE p[127] END) END AS ethnic_uc_moroccan_reg,
    CASE WHEN length((CASE WHEN p[128] = '\N' THEN NULL ELSE p[128] END)) <= 1 THEN (CASE WHEN p[128] = '\N' THEN NULL ELSE p[128] END) END AS ethnic_uc_somali_reg,
    CASE WHEN length((CASE WHEN p[129] = '\N' THEN NULL ELSE p[129] END)) <= 1 THEN (CASE WHEN p[129] = '\N' THEN NULL ELSE p[129] END) END AS ethnic_uc_sudanese_reg,
    CASE WHEN length((CASE WHEN p[130] = '\N' THEN NULL ELSE p[130] END)) <= 1 THEN (CASE WHEN p[130] = '\N' THEN NULL ELSE p[130] END) END AS ethnic_uc_tunisian_reg,
    CASE WHEN length((CASE WHEN p[131] = '\N' THEN NULL ELSE p[131] END)) <= 1 THEN (CASE WHEN p[131] = '\N' THEN NULL ELSE p[131] END) END AS ethnic_uc_other_n_african_reg,
    CASE WHEN length((CASE WHEN p[132] = '\N' THEN NULL ELSE p[132] END)) <= 2 THEN (CASE WHEN p[132] = '\N' THEN NULL ELSE p[132] END) END AS gender_identification,
    CASE WHEN length((CASE WHEN p[133] = '\N' THEN NULL ELSE p[133] END)) <= 1 THEN (CASE WHEN p[133] = '\N' THEN NULL ELSE p[133] END) END AS gender_at_birth,
    CASE WHEN length((CASE WHEN p[134] = '\N' THEN NULL ELSE p[134] END)) <= 2 THEN (CASE WHEN p[134] = '\N' THEN NULL ELSE p[134] END) END AS sexual_orientation,
    CASE WHEN length((CASE WHEN p[135] = '\N' THEN NULL ELSE p[135] END)) <= 250 THEN (CASE WHEN p[135] = '\N' THEN NULL ELSE p[135] END) END AS sexual_orientation_please_specify,
    year_registered, term_registered_code, record_type, campus_registered_code
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), '|') AS p FROM routed WHERE layout = '3wk')
)
SELECT year_registered, term_registered_code, campus_registered_code, class_year_code,
  CAST(count(DISTINCT identification_number) AS BIGINT) AS students
FROM typed_3wk GROUP BY ALL
